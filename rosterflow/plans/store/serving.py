"""Synchronize the serving table with the profile store."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import DEFAULT_AS_OF
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.operators.subjects import erasures, is_erased
from rosterflow.plans.privacy.retention import RETENTION_DAYS, retention_cutoff
from rosterflow.schemas import FLAT_COLUMNS, VALUE_COLUMNS
from rosterflow.session import materialize, resolve_output_dir, run_together
from rosterflow.sinks.connectors import ParquetServingTable, ServingTable
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sinks.tables import publish_all
from rosterflow.sources.tables import read_validated_table, read_messages, read_table

_ACTIONS = ("insert", "update", "delete")


class OutOfSyncError(RuntimeError):
    """Raised when the serving table does not match the target state after a sync."""


def serving_table_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Sync the serving table with the store, excluding erased and expired profiles, and return the changed rows.

    Both tables are seeded from the stored profiles, and the topic is upserted into the store. This job
    uses a Parquet-backed serving table; call `sync_serving_table` to use another backend.
    """
    out_dir = resolve_output_dir(spark, out_dir, "serving_table_sync")
    stored_df = read_validated_table(spark, data_dir, "stored_profiles")
    store = ProfileStore(spark, out_dir)
    serving_table = ParquetServingTable(f"{out_dir}/serving/profiles")

    def load_store() -> None:
        store.seed(stored_df)
        store.upsert(
            get_accepted_deliveries(read_messages(spark, data_dir), *FLAT_COLUMNS)
        )

    def seed_serving_table() -> None:
        if serving_table.is_new(spark):
            serving_table.apply(stored_df.withColumn("deleted", F.lit(False)))

    run_together(spark, load_store, seed_serving_table)
    erasures_df = erasures(read_table(spark, data_dir, "subject_requests"))
    return sync_serving_table(
        store.read(),
        erasures_df,
        retention_cutoff(as_of, retention_days),
        serving_table,
        out_dir,
    )


def sync_serving_table(
    stored_df: DataFrame,
    erasures_df: DataFrame,
    cutoff: Column,
    serving_table: ServingTable,
    out_dir: str,
) -> DataFrame:
    """Sync `serving_table` with the profiles in `stored_df` that are neither erased nor expired.

    Returns the changed rows with their `sync_action` (insert, update or delete). Deleted rows carry only
    the email and a `delete_reason`. The keys to delete and the counts are written to `out_dir` before
    changes are applied. An empty email is not a valid key, so it is counted and skipped. Raises
    `OutOfSyncError` if the table still differs when read back.
    """
    spark = stored_df.sparkSession
    delete_reason = F.when(F.col("erase_until").isNotNull(), "erased").when(
        F.col("written_at") < cutoff, "expired"
    )
    target_values = F.when(delete_reason.isNull(), F.struct(*VALUE_COLUMNS))
    joined_df = stored_df.join(erasures_df, is_erased("written_at"), "left")
    target_df = materialize(
        joined_df.select(
            "email", target_values.alias("wanted"), delete_reason.alias("reason")
        )
    )

    changes_df = materialize(_diff_tables(target_df, serving_table.read(spark)))
    is_delete = F.col("sync_action") == "delete"
    counts_df = changes_df.agg(
        *(
            F.count_if(F.col("sync_action") == action).alias(f"{action}s")
            for action in _ACTIONS
        )
    )
    empty_key_count = target_df.agg(
        F.count_if((F.col("email") == "") & F.col("wanted").isNotNull())
    ).scalar()
    reports = {
        "keys_to_delete": changes_df.filter(is_delete).select("email", "delete_reason"),
        "sync_counts": counts_df.withColumn("refused_empty_keys", empty_key_count),
    }
    publish_all(reports, out_dir)

    if not changes_df.isEmpty():
        serving_table.apply(changes_df.withColumn("deleted", is_delete))
    serving_table.purge(spark)
    if mismatch_count := _diff_tables(target_df, serving_table.read(spark)).count():
        raise OutOfSyncError(
            f"{mismatch_count} rows of the serving table differ from the store"
        )
    return changes_df


def _diff_tables(target_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes needed to make `serving_df` match `target_df`.

    Both sides are keyed by email, so the full outer join yields one row per email.
    """
    joined_df = target_df.join(
        serving_df.select("email", F.struct(*VALUE_COLUMNS).alias("served")),
        "email",
        "full",
    )
    target_values = F.col("wanted")
    action = (
        F.when(target_values.isNull(), "delete")
        .when(F.col("served").isNull(), "insert")
        .otherwise("update")
    )
    return joined_df.filter(
        (F.col("email") != "") & ~target_values.eqNullSafe(F.col("served"))
    ).select(
        *(
            name if name == "email" else target_values[name].alias(name)
            for name in FLAT_COLUMNS
        ),
        action.alias("sync_action"),
        F.when(target_values.isNull(), F.coalesce("reason", F.lit("expired"))).alias(
            "delete_reason"
        ),
    )
