"""Store repair jobs for duplicate keys, stale ages and lost writes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import normalize_email
from rosterflow.functions.times import (
    DEFAULT_AS_OF,
    age_on,
    epoch_micros,
    parse_date_prefix,
)
from rosterflow.operators.batches import find_lost_batches, with_batch
from rosterflow.operators.joins import Lookup, lookup_join, semi_join
from rosterflow.operators.profiles import get_latest_profiles
from rosterflow.operators.subjects import erasures, exclude_erased_profiles
from rosterflow.schemas import FLAT_COLUMNS, POSITION_COLUMNS, VALUE_COLUMNS
from rosterflow.session import resolve_output_dir
from rosterflow.sinks.profile_store import STORED_COLUMNS, ProfileStore
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_validated_table, read_positions, read_table


def store_key_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the store after deduplicating emails that differ only in case or surrounding whitespace."""
    deduplicated = deduplicate_by_normalized_email(
        read_table(spark, data_dir, "stored_profiles")
    )
    return publish(
        deduplicated,
        f"{resolve_output_dir(spark, out_dir, 'store_key_cleanup')}/cleaned_profiles",
    )


def deduplicate_by_normalized_email(stored: DataFrame) -> DataFrame:
    """Keep the most recently written row per normalized email, breaking ties by original email in ascending order."""
    row = F.struct(*VALUE_COLUMNS, "written_at", "source_email")
    sort_key = F.struct(-epoch_micros(F.col("written_at")), "source_email")
    return (
        stored.withColumnRenamed("email", "source_email")
        .groupBy(normalize_email("source_email").alias("email"))
        .agg(F.min_by(row, sort_key).alias("winner"), F.count("*").alias("merged_rows"))
        .select("email", "winner.*", "merged_rows")
        .select(*STORED_COLUMNS, "source_email", "merged_rows")
    )


def store_age_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the store with each age recalculated from the birthdate, keeping the old value as `previous_age`.

    The age is left unchanged if the birthdate is invalid or in the future.
    """
    stored = read_table(spark, data_dir, "stored_profiles").withColumn(
        "birth_date", parse_date_prefix("birthdate")
    )
    age_columns = {
        "previous_age": F.col("age"),
        "age": F.coalesce(age_on(F.col("birth_date"), as_of), "age"),
    }
    refreshed = stored.withColumns(age_columns).select(*STORED_COLUMNS, "previous_age")
    return publish(
        refreshed,
        f"{resolve_output_dir(spark, out_dir, 'store_age_refresh')}/refreshed_profiles",
    )


def lost_write_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the batches that were committed despite a failed write, and return the restored rows.

    Only messages in those batches are parsed. Newer stored rows are preserved, and subjects who have since
    requested erasure are not restored. If the store doesn't exist yet, it is seeded from `stored_profiles`.
    """
    batch_offsets = read_table(spark, data_dir, "batch_offsets")
    lost_batches = Lookup.of(
        find_lost_batches(read_table(spark, data_dir, "log_lines"), batch_offsets)
    )
    batched_positions = with_batch(read_positions(spark, data_dir), batch_offsets)
    lost_positions = Lookup.of(
        lookup_join(
            batched_positions,
            lost_batches,
            ["batch_id"],
            POSITION_COLUMNS,
            "semi",
            costly=True,
        ).select(*POSITION_COLUMNS)
    )

    messages = semi_join(
        read_table(spark, data_dir, "profile_messages"),
        lost_positions,
        POSITION_COLUMNS,
    )
    erased_subjects = erasures(read_table(spark, data_dir, "subject_requests"))
    store = ProfileStore(spark, resolve_output_dir(spark, out_dir, "lost_write_repair"))
    store.seed(read_validated_table(spark, data_dir, "stored_profiles"))
    store.upsert(
        exclude_erased_profiles(
            get_latest_profiles(messages, *FLAT_COLUMNS), erased_subjects
        )
    )
    return semi_join(store.read(), lost_positions, POSITION_COLUMNS).select(
        *STORED_COLUMNS, *POSITION_COLUMNS
    )
