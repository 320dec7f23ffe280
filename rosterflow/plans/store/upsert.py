"""Upsert profiles into the profile store, keyed by email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.profiles import get_accepted_deliveries, get_latest_profiles
from rosterflow.schemas import FLAT_COLUMNS, SEND_ORDER
from rosterflow.session import resolve_output_dir
from rosterflow.sinks.profile_store import STORED_COLUMNS, ProfileStore
from rosterflow.sources.tables import read_validated_table, read_messages


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile per email in the topic, with its message timestamp, partition and offset."""
    return get_latest_profiles(read_messages(spark, data_dir), *FLAT_COLUMNS).select(
        *FLAT_COLUMNS, *SEND_ORDER
    )


def profile_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the topic into a store seeded from the stored profiles, and return the merged store.

    A stored row is retained if it is newer than the latest message for its email. `merge_action`
    indicates whether each row was inserted, updated or kept.
    """
    store = ProfileStore(
        spark, resolve_output_dir(spark, out_dir, "profile_store_merge")
    )
    stored_df = read_validated_table(spark, data_dir, "stored_profiles")
    store.seed(stored_df)
    seed_keys_df = stored_df.select("email", F.lit(True).alias("was_stored"))
    store.upsert(get_accepted_deliveries(read_messages(spark, data_dir), *FLAT_COLUMNS))
    action = (
        F.when(F.col("msg_offset").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        store.read()
        .join(seed_keys_df, "email", "left")
        .select(*STORED_COLUMNS, action.alias("merge_action"))
    )
