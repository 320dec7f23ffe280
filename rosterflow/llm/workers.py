"""Helpers for running NumPy code on executors, processing text in chunks to bound task memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.session import get_shared_dir
from rosterflow.sinks.folders import HadoopDirectory

CHUNK_BYTES = 1 << 21

# The result of processing a chunk: one Arrow array, NumPy array or list per output column.
Columns = tuple

# By default Spark allows Arrow batches of up to 64 MB, and the JVM and Python each hold several copies of a batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES` unless a limit is already set, and ship this package to executors.

    The package is shipped once per SparkContext, so it doesn't need to be installed on the executors.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    sc.addPyFile(
        HadoopDirectory(spark, get_shared_dir(spark)).write_file(
            archive_name, buffer.getvalue()
        )
    )
    _prepared_contexts.add(sc)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of about `chunk_bytes` each. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def map_batches(
    df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the columns of each Arrow batch of `df`. It may yield any number of batches matching `schema`."""
    return map_partitions(
        df,
        lambda batches: (out for batch in batches for out in func(*batch.columns)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but `func` receives an iterator over a partition's non-empty batches, in order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    text: Column,
    chunk_bytes: int,
) -> Column:
    """Map each `text` to a struct of `schema`. `func` takes a chunk of texts as bytes and returns one row per text."""
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(list(func(texts[chunk])), schema=arrow_schema)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a downstream filter and run it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        text.cast("binary")
    )
