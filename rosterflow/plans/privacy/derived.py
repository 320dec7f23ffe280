"""Erasure and retention for the tables that the streaming jobs derive from the topic."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import DEFAULT_AS_OF
from rosterflow.operators.frames import union_by_name, union_with_source
from rosterflow.operators.joins import Lookup
from rosterflow.operators.profiles import get_quarantine_records, validate_deliveries
from rosterflow.operators.subjects import find_messages_to_erase, erasures, is_erased
from rosterflow.plans.privacy.retention import RAW_RETENTION_DAYS, retention_cutoff
from rosterflow.schemas import FLAT_COLUMNS, POSITION_COLUMNS, SEND_ORDER
from rosterflow.session import materialize, resolve_output_dir, run_together
from rosterflow.sinks.quarantine import open_quarantine_table
from rosterflow.sinks.tables import INITIAL_BATCH, run_deletions_concurrently, publish
from rosterflow.sources.tables import read_messages, read_table
from rosterflow.streaming.changes import ChangeFeed, compute_changes
from rosterflow.streaming.store import get_first_messages, open_new_user_table


class DerivedTables:
    """The quarantine, sent profiles, change feed and new users tables that the streaming jobs maintain in `out_dir`."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._quarantine = open_quarantine_table(spark, out_dir)
        self._changes = ChangeFeed(spark, out_dir)
        self._new_users = open_new_user_table(spark, out_dir)

    def fill_missing(self, messages: DataFrame, stored_profiles: DataFrame) -> None:
        """Backfill any missing tables in a single pass over the whole topic."""
        tables = (
            self._quarantine,
            self._changes.history,
            self._changes.feed,
            self._new_users,
        )
        if not any(table.is_new() for table in tables):
            return
        validated = materialize(validate_deliveries(messages).distinct())
        profiles = validated.filter("accepted").select(*SEND_ORDER, *FLAT_COLUMNS)
        new_users = get_first_messages(profiles).join(
            stored_profiles.select("email"), "email", "anti"
        )
        backfill_dfs = (
            get_quarantine_records(validated),
            profiles,
            compute_changes(profiles, INITIAL_BATCH),
            new_users,
        )
        writes = (
            partial(table.replace, df)
            for table, df in zip(tables, backfill_dfs)
            if table.is_new()
        )
        run_together(self._spark, *writes)

    def purge(self, erased_subjects: Lookup, as_of: date, retention_days: int) -> None:
        """Delete all rows derived from messages that have expired or are covered by an erasure request.

        A change record derives from two messages for the same email. The earlier one always becomes
        eligible for deletion first, so the change feed is purged by `previous_ts`.
        """
        cutoff = retention_cutoff(as_of, retention_days)

        def find_profiles_to_purge(ts_col: str, df: DataFrame) -> DataFrame:
            return union_by_name(
                df.filter(F.col(ts_col) < cutoff),
                df.join(erased_subjects.hinted(), is_erased(ts_col), "semi"),
            )

        def find_messages_to_purge(df: DataFrame) -> DataFrame:
            is_expired = F.col("msg_ts") < cutoff
            return union_by_name(
                df.filter(is_expired),
                find_messages_to_erase(
                    df.filter(~is_expired), erased_subjects.hinted()
                ),
            )

        run_deletions_concurrently(
            self._spark,
            partial(self._quarantine.purge, find_messages_to_purge, POSITION_COLUMNS),
            partial(
                self._changes.history.purge,
                partial(find_profiles_to_purge, "msg_ts"),
                POSITION_COLUMNS,
            ),
            partial(
                self._changes.last_sent.purge,
                partial(find_profiles_to_purge, "msg_ts"),
                POSITION_COLUMNS,
            ),
            partial(
                self._changes.feed.purge,
                partial(find_profiles_to_purge, "previous_ts"),
                [*POSITION_COLUMNS, "previous_ts"],
            ),
            partial(
                self._new_users.purge,
                partial(find_profiles_to_purge, "first_seen"),
                POSITION_COLUMNS,
            ),
        )

    def records(self) -> dict[str, DataFrame]:
        """Return each table in a common schema: message position, changed column (if any), timestamp and email."""
        tables = {
            "quarantine": (self._quarantine.read(), "''", "msg_ts", "string(null)"),
            "sent_profiles": (self._changes.history.read(), "''", "msg_ts", "email"),
            "changes": (self._changes.read(), "column_name", "changed_at", "email"),
            "new_users": (self._new_users.read(), "''", "first_seen", "email"),
        }
        return {
            name: df.selectExpr(
                *POSITION_COLUMNS,
                f"{column_expr} as column_name",
                f"{ts_col} as msg_ts",
                f"{email_expr} as email",
            )
            for name, (df, column_expr, ts_col, email_expr) in tables.items()
        }


def derived_table_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = RAW_RETENTION_DAYS,
) -> DataFrame:
    """Purge erased and expired messages from the quarantine, sent profiles, change feed and new users tables.

    Operates on the tables that the drained streams wrote to `out_dir`; missing tables are first backfilled from
    the topic. Returns the retained rows and writes the kept and deleted row counts to `derived_purge_counts`.
    """
    out_dir = resolve_output_dir(spark, out_dir, "derived_table_purge")
    tables = DerivedTables(spark, out_dir)
    tables.fill_missing(
        read_messages(spark, data_dir), read_table(spark, data_dir, "stored_profiles")
    )
    counts_before = dict(
        union_with_source(tables.records(), "dataset")
        .groupBy("dataset")
        .count()
        .collect()
    )

    tables.purge(
        Lookup.of(erasures(read_table(spark, data_dir, "subject_requests"))),
        as_of,
        retention_days,
    )

    retained = tables.records()
    counts = {
        name: df.agg(
            F.count("*").alias("kept"),
            (counts_before.get(name, 0) - F.count("*")).alias("deleted"),
        )
        for name, df in retained.items()
    }
    publish(union_with_source(counts, "dataset"), f"{out_dir}/derived_purge_counts")
    return union_with_source(retained, "dataset")
