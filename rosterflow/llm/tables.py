"""Corpus table readers and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.joins import Lookup, anti_join
from rosterflow.sources.tables import read_table, table_path

_HASH_RANGE = 1 << 52


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `documents`, `pages` or `conversations`. Single-file tables are repartitioned by id to use all cores."""
    df = read_table(spark, data_dir, table_name)
    if len(df.inputFiles()) > 1:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark")).select(
        "item_id", "text"
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return the `text_hash` column, which distinguishes rows with a duplicate or null `doc_id`."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def document_key(hash_col: Column | str = "text_hash") -> Column:
    """Return the join key `key`: a struct of `doc_id` and text hash, in which null ids compare equal."""
    return F.struct("doc_id", hash_col).alias("key")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(text_hash()), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against `exclusions` on `doc_id` and `text_hash`, preserving all columns of `docs`."""
    excluded_keys = Lookup.of(exclusions.select(document_key()).distinct())
    return anti_join(key_by_document(docs), excluded_keys, ["key"]).select("row.*")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic value in [0, 1), so that sampling is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
