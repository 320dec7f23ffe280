"""File-based output tables with atomic, idempotent writes.

Each write goes to a new subfolder, named after the batch range it covers, and becomes visible once
Spark writes the `_SUCCESS` marker. It then supersedes earlier writes of the same batches, so a failed
write has no effect, and a replayed micro-batch or a rerun is never counted twice.
A table supports only one writer at a time.

A run deletes only the subfolders that it wrote itself. If rows that must be deleted remain in an earlier
run's subfolders, it raises `StaleFoldersError`, listing them for the storage owner to clean up.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.operators.joins import (
    Lookup,
    prefilter_by_keys,
    split_by_key_filter,
    anti_join,
)
from rosterflow.schemas import LONG, enforce_schema, build_struct
from rosterflow.session import estimate_size_bytes, run_together, get_shuffle_partitions
from rosterflow.sinks.folders import HadoopDirectory

Transform = Callable[[DataFrame], DataFrame]

# Batch ID for rows that existed before a stream's first micro-batch.
INITIAL_BATCH = -1

# Number of consecutive writes merged into one at each compaction level.
COMPACTION_WIDTH = 16

# A folder of at least this size that holds half or more of its table's bytes is merged without a full shuffle.
LARGE_BASE_BYTES = 64 << 20

# Maximum number of keys for page-level lookups in an indexed table. Above this, the table is scanned once.
MAX_POINT_LOOKUPS = 256
ROWS_PER_INDEXED_PAGE = 1000

# Minimum range partition size for an indexed table, matching Spark's minimum shuffle partition size.
MIN_RANGE_BYTES = 1 << 20

_folders_of_this_run: set[str] = set()

_WRITE_NAME_PATTERN = re.compile(r"write_(\d+)(?:_batches_(-?\d+)_to_(-?\d+))?")


class IncompleteErasureError(RuntimeError):
    """Files still contain records that should have been deleted."""


class StaleFoldersError(IncompleteErasureError):
    """The tables are correct, but stale `folders` from earlier runs still contain deleted records."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"deleted records remain in these folders of earlier runs: {', '.join(folders)}"
        )
        self.folders = folders


class _Write(NamedTuple):
    """One write's subfolder. An addition has no batch ID: it supersedes nothing and counts as initial data."""

    serial: int
    first_batch: int = INITIAL_BATCH
    last_batch: int = INITIAL_BATCH
    is_addition: bool = False

    @property
    def name(self) -> str:
        batch_suffix = (
            ""
            if self.is_addition
            else f"_batches_{self.first_batch}_to_{self.last_batch}"
        )
        return f"write_{self.serial:08d}{batch_suffix}"

    def covers(self, other: "_Write") -> bool:
        return (
            not self.is_addition
            and self.first_batch <= other.first_batch
            and other.last_batch <= self.last_batch
        )


def _parse_write_names(names: list[str]) -> list[_Write]:
    parsed_names = (
        match.groups() for match in map(_WRITE_NAME_PATTERN.fullmatch, names) if match
    )
    return sorted(
        (
            _Write(int(serial), int(first), int(last))
            if first
            else _Write(int(serial), is_addition=True)
        )
        for serial, first, last in parsed_names
    )


class BatchTable:
    """A table that supports per-batch appends and full overwrites.

    `merge` makes it a keyed table: it reduces rows to one per key, and is applied to each appended
    batch and across batches on read. Passing `keys` lets a read merge only the keys present in newer
    folders. With an `index`, each file is sorted by a hash of that expression to speed up `matching`.
    Rows are validated against `schema` before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Transform | None = None,
        file_format: str = "parquet",
        keys: Sequence[str] = (),
        index: Column | None = None,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._merge = merge or (lambda rows: rows)
        self._file_format = file_format
        self._keys = keys
        self._index = index
        self._folder = HadoopDirectory(spark, path)
        self._folder.create()

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._current()

    def last_batch(self) -> int:
        """Return the highest committed batch ID."""
        return max(
            (write.last_batch for write in self._current()), default=INITIAL_BATCH
        )

    def folders(self, before: int | None = None) -> list[str]:
        """Return the table's active folders, optionally as they were before the given batch."""
        return [self._path(write) for write in self._current(before)]

    def size_bytes(self, before: int | None = None) -> int:
        """Return the total size of the files in `folders`."""
        return sum(
            self._folder.child_bytes(write.name) for write in self._current(before)
        )

    def read(
        self,
        before: int | None = None,
        only: Transform | None = None,
        pending: DataFrame | None = None,
        is_lookup: bool = False,
    ) -> DataFrame:
        """Read the table, optionally as it was before the given batch.

        `only` filters keys before the merge, so that the others are never shuffled. Set `is_lookup` if it
        selects just one batch's keys: merging them all is cheaper than a second scan of a large base.
        `pending` rows are treated as already appended, so their writer doesn't need to read them back.
        """

        def load_filtered(writes: list[_Write]) -> DataFrame:
            rows = self._load(writes)
            return (only(rows) if only else rows).drop("key_hash")

        active_writes = self._current(before)
        if pending is not None:
            return self._merge(
                load_filtered(active_writes).unionByName(
                    enforce_schema(pending, self._schema)
                )
            )
        if len(active_writes) < 2:
            return load_filtered(active_writes)
        base_write = None if is_lookup else self._large_base(active_writes)
        if base_write is None:
            return self._merge(load_filtered(active_writes))
        delta_df = load_filtered(
            [write for write in active_writes if write != base_write]
        )
        unchanged_df, affected_df = split_by_key_filter(
            load_filtered([base_write]), delta_df, self._keys
        )
        return unchanged_df.unionByName(self._merge(affected_df.unionByName(delta_df)))

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Like `read`, but return every row as written, including those superseded by a later batch."""
        return self._load(self._current(before))

    def matching(self, lookup_df: DataFrame, key: Column) -> Transform:
        """Build a `read` filter for rows whose index equals a `key` in `lookup_df`, with few false positives.

        A small batch reads only the pages that contain its keys, regardless of table size. A large one would
        touch most pages anyway, so it amortizes a single scan over its rows.
        """
        hashes = (
            lookup_df.select(F.xxhash64(key)).distinct().take(MAX_POINT_LOOKUPS + 1)
        )
        if not hashes:
            return lambda rows: rows.filter(F.lit(False))
        if len(hashes) > MAX_POINT_LOOKUPS:
            return lambda rows: prefilter_by_keys(rows, self._index, lookup_df, key)
        # Parquet's page index can use equalities, but not a long `in`. Files written without the index have no hash.
        condition = " or ".join(
            ["key_hash is null", *(f"key_hash = {value:d}L" for (value,) in hashes)]
        )
        return lambda rows: rows.filter(condition)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, is_merged: bool = False
    ) -> None:
        """Append one batch, superseding any earlier attempt at that batch.

        Rows from outside a stream have no `batch_id` and don't affect the stream's batch numbering.
        Set `is_merged` if there is already one row per key, so that a keyed table can skip the shuffle.
        """
        rows = enforce_schema(rows, self._schema)
        if batch_id is None:
            if (
                self._keys
                and sum(write.is_addition for write in self._current())
                >= COMPACTION_WIDTH
            ):
                self.replace(self.read())
            write = _Write(self._next_serial(), is_addition=True)
        else:
            self._require_latest(batch_id)
            self._compact(batch_id)
            write = _Write(self._next_serial(), batch_id, batch_id)
        self._write(rows if is_merged else self._merge(rows), write)

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **options: object
    ) -> None:
        """Overwrite the table with `rows`, as of `batch_id` in a stream. Keyed rows must already be merged."""
        rows = enforce_schema(rows, self._schema)
        if batch_id is None:
            batch_id = self.last_batch()
        else:
            self._require_latest(batch_id)
            self.discard_replaced(before=batch_id)
        self._write(
            self._in_ranges(rows),
            _Write(self._next_serial(), INITIAL_BATCH, batch_id),
            **options,
        )

    def purge(
        self, overdue: Transform, id_columns: Sequence[str], before: int | None = None
    ) -> None:
        """Delete the rows selected by `overdue` from all files. `id_columns` must uniquely identify them.

        The table is rewritten only if it contains such a row. A running stream purges the batches `before` its
        current one; any other purge ends with `require_absent`.
        """
        if active_writes := self._current(before):
            purge_keys = Lookup.of(
                overdue(self._load(active_writes)).select(*id_columns).distinct()
            )
            if purge_keys.row_count:
                rewrite = _Write(
                    self._next_serial(),
                    INITIAL_BATCH,
                    max(write.last_batch for write in active_writes),
                )
                self._write(
                    self._in_ranges(
                        anti_join(self.read(before), purge_keys, id_columns)
                    ),
                    rewrite,
                )
        if before is None:
            self.require_absent(overdue)
        else:
            self.discard_replaced(before)

    def require_absent(self, overdue: Transform) -> None:
        """Delete this run's stale folders, and raise if an earlier run's may contain rows selected by `overdue`."""
        self.discard_replaced()
        active_writes = self._current()
        committed = _parse_write_names(self._folder.children_holding("_SUCCESS"))
        superseded = [write for write in committed if write not in active_writes]
        # Incomplete writes can't be read, so assume that they contain such rows.
        incomplete = [
            write
            for write in self._all()
            if write not in committed and self._folder.child_bytes(write.name)
        ]
        if incomplete or (superseded and not overdue(self._load(superseded)).isEmpty()):
            raise StaleFoldersError(
                [self._path(write) for write in sorted(superseded + incomplete)]
            )

    def discard_replaced(self, before: int | None = None) -> None:
        """Delete the folders written by this run that the table no longer reads."""
        retained_writes = {*self._current(), *self._current(before)}
        for write in self._all():
            if (
                write not in retained_writes
                and self._path(write) in _folders_of_this_run
            ):
                self._folder.remove_child(write.name)
                _folders_of_this_run.remove(self._path(write))

    def replaced_folders(self) -> list[str]:
        """Return the table's stale folders. Cleaning up those from earlier runs is left to the storage owner."""
        active_writes = self._current()
        # A write that started after the last committed one may still be in progress.
        finished_writes = (
            write
            for write in self._all()
            if active_writes and write < active_writes[-1]
        )
        return [
            self._path(write) for write in finished_writes if write not in active_writes
        ]

    def _all(self) -> list[_Write]:
        return _parse_write_names(self._folder.children())

    def _load(self, writes: list[_Write]) -> DataFrame:
        schema = (
            self._schema
            if self._index is None
            else build_struct(self._schema, key_hash=LONG)
        )
        if not writes:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*null_columns).filter(F.lit(False))
        return (
            self._spark.read.schema(schema)
            .format(self._file_format)
            .load([self._path(write) for write in writes])
        )

    def _large_base(self, writes: list[_Write]) -> _Write | None:
        if not self._keys:
            return None
        sizes = {write: self._folder.child_bytes(write.name) for write in writes}
        largest = max(sizes, key=sizes.get)
        return (
            largest
            if sizes[largest] >= max(LARGE_BASE_BYTES, sum(sizes.values()) / 2)
            else None
        )

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition a large write by index hash, so that a key lookup touches only one file.

        Hashes are uniformly distributed, so the ranges have equal width. Sampling bounds would compute `rows` twice.
        """
        if self._index is None:
            return rows
        num_partitions = min(
            1 + estimate_size_bytes(rows) // MIN_RANGE_BYTES,
            get_shuffle_partitions(self._spark),
        )
        partition_id = (
            F.width_bucket(
                F.xxhash64(self._index),
                F.lit(-(2.0**63)),
                F.lit(2.0**63),
                num_partitions,
            )
            - 1
        )
        return rows.repartitionById(num_partitions, partition_id.cast("int"))

    def _current(self, before: int | None = None) -> list[_Write]:
        active_writes: list[_Write] = []
        for write in _parse_write_names(self._folder.children_holding("_SUCCESS")):
            if before is None or write.last_batch < before:
                active_writes = [
                    earlier for earlier in active_writes if not write.covers(earlier)
                ] + [write]
        return active_writes

    def _require_latest(self, batch_id: int) -> None:
        if batch_id < self.last_batch():
            raise RuntimeError(
                f"{self._folder.path} already holds batches after {batch_id}; it belongs to another progress folder"
            )

    def _compact(self, batch_id: int) -> None:
        """Compact recent writes, keeping folder count and write amplification logarithmic in the number of batches."""
        span = 1
        while batch_id > 0 and batch_id % (span * COMPACTION_WIDTH) == 0:
            span *= COMPACTION_WIDTH
        if span == 1:
            return
        recent = [
            write
            for write in self._current(batch_id)
            if write.first_batch >= batch_id - span
        ]
        if len(recent) > 1:
            # Folders superseded by this compaction are kept until the next one, for in-flight readers.
            self.discard_replaced(before=batch_id)
            rows = self._in_ranges(self._merge(self._load(recent).drop("key_hash")))
            self._write(
                rows,
                _Write(
                    self._next_serial(),
                    min(write.first_batch for write in recent),
                    batch_id - 1,
                ),
            )

    def _next_serial(self) -> int:
        return 1 + max((write.serial for write in self._all()), default=0)

    def _write(self, rows: DataFrame, write: _Write, **options: object) -> None:
        if self._index is not None:
            rows = rows.withColumn(
                "key_hash", F.xxhash64(self._index)
            ).sortWithinPartitions("key_hash")
            options = {"parquet.page.row.count.limit": ROWS_PER_INDEXED_PAGE, **options}
        writer = rows.write.format(self._file_format).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        _folders_of_this_run.add(self._path(write))
        writer.options(**options).save(self._path(write))

    def _path(self, write: _Write) -> str:
        return f"{self._folder.path}/{write.name}"


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Overwrite the table at `path` with `rows`, and read it back."""
    table = BatchTable(rows.sparkSession, path, rows.schema, file_format=file_format)
    table.replace(rows, **options)
    return table.read()


def publish_without(retained_df: DataFrame, path: str, overdue: Transform) -> DataFrame:
    """Publish the rows left after a deletion, and verify that no earlier version has rows selected by `overdue`."""
    published_df = publish(retained_df, path)
    BatchTable(retained_df.sparkSession, path, retained_df.schema).require_absent(
        overdue
    )
    return published_df


def run_deletions_concurrently(
    spark: SparkSession, *deletions: Callable[[], Any]
) -> list[Any]:
    """Like `run_together`, but report the stale folders of all tables in a single error at the end."""
    stale_folders: list[str] = []

    def try_delete(delete: Callable[[], Any]) -> Any:
        try:
            return delete()
        except StaleFoldersError as error:
            stale_folders.extend(error.folders)

    results = run_together(
        spark, *(partial(try_delete, delete) for delete in deletions)
    )
    if stale_folders:
        raise StaleFoldersError(sorted(stale_folders))
    return results


def publish_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    published = run_together(
        spark,
        *(partial(publish, rows, f"{folder}/{name}") for name, rows in tables.items()),
    )
    return dict(zip(tables, published))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the published Parquet table at `path`. Keyed tables aren't merged."""
    if not HadoopDirectory(spark, path).holds("write_*/_SUCCESS"):
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(*BatchTable(spark, path, StructType()).folders())


def find_stale_folders(spark: SparkSession, out_dir: str) -> list[str]:
    """Return the stale folders of all tables in `out_dir` and its subfolders."""
    root = HadoopDirectory(spark, out_dir)
    paths = sorted({*root.parents_of("*/write_*"), *root.parents_of("*/*/write_*")})
    return [
        folder
        for path in paths
        for folder in BatchTable(spark, path, StructType()).replaced_folders()
    ]
