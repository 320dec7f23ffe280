"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, supporting local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_mounted(self) -> bool:
        """Return whether the directory is on a locally mounted file system (the `file` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self._files.exists(self._root):
            self._files.mkdirs(self._root)

    def holds(self, pattern: str) -> bool:
        """Return whether any path in the directory matches the glob `pattern`."""
        return len(self._glob(pattern)) > 0

    def children(self) -> list[str]:
        """List the names of the directory's immediate children."""
        return [status.getPath().getName() for status in self._glob("*")]

    def children_holding(self, file_name: str) -> list[str]:
        """List the names of the subdirectories that contain `file_name`."""
        return [
            status.getPath().getParent().getName()
            for status in self._glob(f"*/{file_name}")
        ]

    def parents_of(self, pattern: str) -> set[str]:
        """Return the full parent paths of all entries matching the glob `pattern`."""
        return {
            status.getPath().getParent().toString() for status in self._glob(pattern)
        }

    def child_bytes(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._files.getContentSummary(
            self._hadoop_path(self._root, name)
        ).getLength()

    def write_file(self, name: str, content: bytes) -> str:
        """Write a new small file and return its fully qualified path."""
        file_path = self._hadoop_path(self._root, name)
        stream = self._files.create(file_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.makeQualified(file_path).toString()

    def remove_child(self, name: str) -> None:
        """Recursively delete a subdirectory."""
        self._files.delete(self._hadoop_path(self._root, name), True)

    def _glob(self, pattern: str) -> list:
        return list(
            self._files.globStatus(self._hadoop_path(self._root, pattern)) or []
        )
