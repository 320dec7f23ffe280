"""Temporary storage for the intermediate tables of multi-pass operators."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rosterflow.session import resolve_output_dir
from rosterflow.sinks.folders import HadoopDirectory


class Scratch:
    """A temporary directory on the cluster's shared storage, deleted when the `with` block exits.

    Its tables survive executor loss. Unlike checkpoints, they are compressed, support column pruning
    and give the optimizer accurate size statistics. Results must be materialized before the block exits.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._path = resolve_output_dir(spark, None, job)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        parent, _, name = self._path.rpartition("/")
        HadoopDirectory(self._spark, parent).remove_child(name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to the scratch directory as Parquet and read it back."""
        path = f"{self._path}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
