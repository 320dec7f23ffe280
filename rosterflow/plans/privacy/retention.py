"""Data retention: purge inactive users' profiles and expired raw records."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import DEFAULT_AS_OF, timestamp_ntz_lit
from rosterflow.operators.batches import get_partition_progress, filter_uncommitted
from rosterflow.operators.frames import union_by_name, union_with_source
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.logs import logged_at, split_log_prefix
from rosterflow.operators.offsets import is_within_offset_range
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.operators.sequences import with_rank
from rosterflow.session import materialize, resolve_output_dir
from rosterflow.sinks.profile_store import STORED_COLUMNS, ProfileStore
from rosterflow.sinks.tables import run_deletions_concurrently, publish, publish_without
from rosterflow.sources.tables import read_validated_table, read_messages, read_table

RETENTION_DAYS = 365
RAW_RETENTION_DAYS = 30


def retention_classify(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Classify each stored profile as `keep` or `expire`, and rank expired profiles by last activity, oldest first."""
    stored = read_table(spark, data_dir, "stored_profiles")
    is_expired = F.col("last_activity") < retention_cutoff(as_of, retention_days)
    classified = materialize(
        _with_last_activity(stored, read_messages(spark, data_dir)).select(
            "email",
            "last_activity",
            F.datediff(F.lit(as_of), F.to_date("last_activity")).alias("idle_days"),
            F.when(is_expired, "expire").otherwise("keep").alias("decision"),
        )
    )
    expired = with_rank(
        classified.filter("decision = 'expire'"),
        ["last_activity", "email"],
        "deletion_order",
    )
    return union_by_name(expired, classified.filter("decision = 'keep'"))


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired profiles from a store seeded from `stored_profiles`, and return the remaining rows.

    Writes the kept and deleted row counts to `purge_counts`, along with the number of stale
    directories from earlier runs. Raises if any of those directories contains a deleted profile.
    """
    out_dir = resolve_output_dir(spark, out_dir, "retention_purge")
    store = ProfileStore(spark, out_dir)
    store.seed(read_validated_table(spark, data_dir, "stored_profiles"))
    initial_count = store.read(values=()).count()

    cutoff = retention_cutoff(as_of, retention_days)
    # Parquet statistics aren't used for TIMESTAMP_NTZ filters, so select recent messages by offset range as well.
    is_recent = F.col("msg_ts") >= cutoff
    in_offset_range = is_within_offset_range(
        read_table(spark, data_dir, "profile_messages").filter(is_recent)
    )
    recent_messages = read_messages(spark, data_dir).filter(in_offset_range & is_recent)
    stale_dirs = store.rewrite(
        _with_last_activity(store.read(), recent_messages).filter(
            F.col("last_activity") >= cutoff
        )
    )
    store.table.require_absent(
        lambda df: df.join(store.read(values=()), "email", "anti")
    )

    counts = store.read().agg(
        cutoff.alias("cutoff"),
        F.count("*").alias("kept"),
        (initial_count - F.count("*")).alias("deleted"),
        F.lit(len(stale_dirs)).alias("folders_left"),
    )
    publish(counts, f"{out_dir}/purge_counts")
    return store.read().select(*STORED_COLUMNS)


def archive_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    retention_days: int = RAW_RETENTION_DAYS,
) -> DataFrame:
    """Write the raw messages, fetches and logs without their expired rows, and return kept and deleted counts.

    These archives contain passwords and ID numbers, so their retention period is much shorter than the store's.
    A message is retained until the consumer has committed its offset, and a log file until its last entry expires.
    Raises if a directory from an earlier run still contains an expired row.
    """
    out_dir = resolve_output_dir(spark, out_dir, "archive_purge")
    cutoff = retention_cutoff(as_of, retention_days)
    archives = {
        name: read_table(spark, data_dir, name)
        for name in ("profile_messages", "fetched_users", "log_lines")
    }
    messages, fetches, log_lines = archives.values()

    progress = Lookup.of(
        get_partition_progress(read_table(spark, data_dir, "batch_offsets"))
    )
    is_recent = F.col("msg_ts") >= cutoff
    last_entries = (
        split_log_prefix(log_lines)
        .groupBy("log_file")
        .agg(F.max(logged_at(F.col("prefix"))).alias("logged_at"))
    )
    expired_files = Lookup.of(
        last_entries.filter(F.col("logged_at") < cutoff).select("log_file")
    )
    retained = {
        "profile_messages": union_by_name(
            messages.filter(is_recent),
            filter_uncommitted(messages.filter(~is_recent), progress),
        ),
        "fetched_users": fetches.filter(F.col("fetched_at") >= cutoff),
        "log_lines": lookup_join(
            log_lines, expired_files, ["log_file"], ["line_no"], "anti"
        ),
    }
    is_purgeable = ~is_recent & (F.col("msg_offset") < F.col("committed_offset"))
    expiry_filters = {
        "profile_messages": lambda df: df.join(
            progress.hinted(), "msg_partition"
        ).filter(is_purgeable),
        "fetched_users": lambda df: df.filter(F.col("fetched_at") < cutoff),
        "log_lines": lambda df: df.join(expired_files.hinted(), "log_file", "semi"),
    }

    def purge_table(name: str) -> DataFrame:
        retained_count = publish_without(
            retained[name], f"{out_dir}/{name}", expiry_filters[name]
        ).agg(F.count("*").alias("kept"))
        return retained_count.withColumn(
            "deleted", archives[name].agg(F.count("*")).scalar() - F.col("kept")
        )

    counts = dict(
        zip(
            retained,
            run_deletions_concurrently(
                spark, *(partial(purge_table, name) for name in retained)
            ),
        )
    )
    return publish(
        union_with_source(counts, "dataset"), f"{out_dir}/archive_purge_counts"
    )


def retention_cutoff(as_of: date, retention_days: int) -> Column:
    """Return the cutoff timestamp; records older than this have expired."""
    return timestamp_ntz_lit(as_of - timedelta(days=retention_days))


def _with_last_activity(stored: DataFrame, messages: DataFrame) -> DataFrame:
    last_sent = (
        get_accepted_deliveries(messages, "email")
        .groupBy("email")
        .agg(F.max("msg_ts").alias("last_sent"))
    )
    return stored.join(last_sent, "email", "left").withColumn(
        "last_activity", F.greatest("written_at", "last_sent")
    )
