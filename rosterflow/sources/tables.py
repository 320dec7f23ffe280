"""Input table schemas and readers. Each table is a Parquet file or folder named NAME.parquet in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schemas import (
    DOUBLE,
    ENVELOPE,
    FLAT_PROFILE,
    LONG,
    POSITION_COLUMNS,
    PROFILE,
    TEXT,
    TIMESTAMP,
    enforce_schema,
    prune_schema,
    build_struct,
)

_DOCUMENT_SCHEMA = build_struct(doc_id=LONG, batch_id=LONG, written_at=TIMESTAMP)

TABLE_SCHEMAS = {
    "profile_messages": ENVELOPE,
    "fetched_users": build_struct(fetch_id=LONG, fetched_at=TIMESTAMP, profile=PROFILE),
    "stored_profiles": build_struct(FLAT_PROFILE, written_at=TIMESTAMP),
    "batch_offsets": build_struct(
        batch_id=LONG,
        msg_partition=LONG,
        end_offset=LONG,
        planned_at=TIMESTAMP,
        committed_at=TIMESTAMP,
    ),
    "age_docs": build_struct(_DOCUMENT_SCHEMA, avg_age=DOUBLE, age_count=LONG),
    "nationality_docs": build_struct(_DOCUMENT_SCHEMA, nat=TEXT, user_count=LONG),
    "domain_docs": build_struct(_DOCUMENT_SCHEMA, email_domain=TEXT, domain_count=LONG),
    "log_lines": build_struct(
        log_file=TEXT, line_no=LONG, component=TEXT, line_text=TEXT
    ),
    "subject_requests": build_struct(
        request_id=LONG, email=TEXT, kind=TEXT, requested_at=TIMESTAMP
    ),
    "processing_register": build_struct(
        entry_id=LONG,
        dataset=TEXT,
        field_path=TEXT,
        data_class=TEXT,
        purpose=TEXT,
        safeguard=TEXT,
    ),
    "documents": build_struct(
        doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
    ),
    "pages": build_struct(page_id=LONG, url=TEXT, html=TEXT),
    "conversations": build_struct(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing on missing columns that `read_table` would fill with nulls."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name]
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic, repartitioning if needed so that message bodies can be parsed in parallel."""
    return repartition_if_needed(
        read_table(spark, data_dir, "profile_messages"), *POSITION_COLUMNS
    )


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated partition, offset and timestamp of every message, without reading the bodies."""
    return (
        read_table(spark, data_dir, "profile_messages")
        .select(*POSITION_COLUMNS, "msg_ts")
        .distinct()
    )


def read_fetched(
    spark: SparkSession, data_dir: str, leaf_paths: Iterable[str]
) -> DataFrame:
    """Read the fetched profiles, pruning the schema so that only the given leaf fields are scanned."""
    schema = prune_schema(
        TABLE_SCHEMAS["fetched_users"],
        ["fetch_id", "fetched_at", *(f"profile.{path}" for path in leaf_paths)],
    )
    return spark.read.schema(schema).parquet(table_path(data_dir, "fetched_users"))


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` if it has too few non-empty splits to keep the cores busy; otherwise skip the shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_splits = cores // 2 + 1
    if len(df.inputFiles()) >= min_splits:
        return df
    # A split is empty unless a row group falls into it, so a large file may still be read by one task.
    if (
        df.rdd.getNumPartitions() >= min_splits
        and df.select(F.spark_partition_id()).distinct().count() >= min_splits
    ):
        return df
    return df.repartition(cores, *keys)
