"""Streaming jobs that maintain the profile store and its derived tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.functions.numbers import total
from rosterflow.functions.text import data_subject_key
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.keyed import min_row_per_key
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.schemas import (
    BINARY,
    FLAT_COLUMNS,
    LONG,
    POSITION_COLUMNS,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from rosterflow.session import cached, run_together
from rosterflow.sinks.profile_store import (
    VERSION_COLUMNS,
    ProfileStore,
    get_latest_profiles,
)
from rosterflow.sinks.tables import BatchTable
from rosterflow.sources.tables import read_validated_table, read_table
from rosterflow.streaming.runner import run_stream

_NEW_USER_SCHEMA = build_struct(
    email=TEXT,
    first_seen=TIMESTAMP,
    msg_partition=LONG,
    msg_offset=LONG,
    full_name=TEXT,
    nat=TEXT,
)
_TOTALS_SCHEMA = build_struct(nat=TEXT, users=LONG, age_count=LONG, age_sum=LONG)


def profile_store_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the profile store, keeping the latest profile for each email."""
    return keep_store(
        spark, build_replay_config(spark, data_dir, out_dir, "profile_store_stream")
    )


def keep_store(spark: SparkSession, config: Config) -> DataFrame:
    """Upsert every micro-batch by email and return the stored profiles. Upserts are idempotent, so the stream is stateless."""
    store = ProfileStore(spark, config.out_dir)
    profiles = get_accepted_deliveries(config.topic.stream(spark), *FLAT_COLUMNS)
    run_stream(profiles, store.upsert, config, "profiles")
    return store.read().select(*FLAT_COLUMNS)


def stream_new_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic and return the first profile of each user who is not already in the store."""
    config = build_replay_config(spark, data_dir, out_dir, "stream_new_users")
    return keep_new_users(spark, config, read_table(spark, data_dir, "stored_profiles"))


def keep_new_users(spark: SparkSession, config: Config, stored: DataFrame) -> DataFrame:
    """Maintain a table of each new email's earliest message. A late message replaces the row if it was sent earlier.

    The `stored` emails are read once, on the first run, into an index of their SHA-256 digests.
    """
    new_users = open_new_user_table(spark, config.out_dir)
    email_digest = F.unhex(F.sha2("email", 256))
    known_digests = BatchTable(
        spark,
        f"{config.progress_dir}/new_users/known",
        build_struct(digest=BINARY),
        index=F.col("digest"),
    )
    if known_digests.is_new():
        known_digests.replace(stored.select(email_digest.alias("digest")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(get_first_messages(batch)) as first_messages:
            candidates = known_digests.read(
                only=known_digests.matching(first_messages, email_digest)
            )
            new_users.append(
                first_messages.join(
                    candidates, email_digest == F.col("digest"), "anti"
                ),
                batch_id,
                is_merged=True,
            )

    profiles = get_accepted_deliveries(
        config.topic.stream(spark), "email", "full_name", "nat"
    )
    run_stream(profiles, write_batch, config, "new_users")
    return new_users.read()


def open_new_user_table(spark: SparkSession, out_dir: str) -> BatchTable:
    """Open the table written by `keep_new_users`."""
    return BatchTable(
        spark,
        f"{out_dir}/new_users",
        _NEW_USER_SCHEMA,
        _get_earliest_per_email,
        keys=["email"],
    )


def get_first_messages(profiles: DataFrame) -> DataFrame:
    """Return the earliest message for each email, in the schema used by `open_new_user_table`."""
    return _get_earliest_per_email(
        profiles.withColumnRenamed("msg_ts", "first_seen").select(
            *_NEW_USER_SCHEMA.names
        )
    )


def stream_current_user_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the user count and average age per nationality for a store seeded from the stored profiles."""
    config = build_replay_config(spark, data_dir, out_dir, "stream_current_user_totals")
    return keep_user_totals(
        spark, config, read_validated_table(spark, data_dir, "stored_profiles")
    )


def keep_user_totals(
    spark: SparkSession, config: Config, stored: DataFrame
) -> DataFrame:
    """Upsert every micro-batch and update the totals incrementally, subtracting old profiles and adding new ones.

    The full store is never re-aggregated. Each batch reads the store and the totals as of the previous
    batch, so replays are idempotent regardless of where the first attempt failed.
    """
    store = ProfileStore(spark, config.out_dir, indexed=True)
    totals = BatchTable(spark, f"{config.out_dir}/user_totals", _TOTALS_SCHEMA)

    def seed_totals() -> None:
        if totals.is_new():
            totals.replace(_aggregate_deltas(_to_signed_deltas(stored, F.lit(1))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(get_latest_profiles(batch), lazily=True) as latest_profiles:
            existing_profiles = store.read(
                batch_id,
                store.matching(latest_profiles, data_subject_key("email")),
                ["nat", "age"],
            )
            updated_totals = _aggregate_deltas(
                union_by_name(
                    totals.read(before=batch_id),
                    _compute_upsert_deltas(existing_profiles, latest_profiles),
                )
            )
            upsert = partial(store.upsert, latest_profiles, batch_id, is_merged=True)
            run_together(
                spark, upsert, partial(totals.replace, updated_totals, batch_id)
            )

    run_together(spark, partial(store.seed, stored), seed_totals)
    profiles = get_accepted_deliveries(config.topic.stream(spark), *FLAT_COLUMNS)
    run_stream(profiles, write_batch, config, "user_totals")
    return totals.read().select(
        "nat",
        "users",
        "age_count",
        F.try_divide("age_sum", "age_count").alias("avg_age"),
    )


def _get_earliest_per_email(senders: DataFrame) -> DataFrame:
    return min_row_per_key(senders, ["email"], ["first_seen", *POSITION_COLUMNS])


def _compute_upsert_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a negative delta for each stored row and a positive delta for each email's latest row after the upsert."""
    versions = union_by_name(stored.withColumn("is_stored", F.lit(True)), incoming)
    profile = F.struct("nat", "age")
    old_and_new = versions.groupBy("email").agg(
        F.max(F.when(F.col("is_stored"), profile)).alias("old"),
        F.max_by(profile, F.struct(*VERSION_COLUMNS)).alias("new"),
    )
    signed_profiles = old_and_new.selectExpr(
        "stack(2, old, -1, new, 1) as (profile, sign)"
    ).dropna(subset="profile")
    return _to_signed_deltas(signed_profiles.select("profile.*", "sign"), F.col("sign"))


def _to_signed_deltas(profiles: DataFrame, sign: Column) -> DataFrame:
    sign = sign.cast("long")
    return profiles.select(
        "nat",
        sign.alias("users"),
        F.when(F.col("age").isNotNull(), sign).alias("age_count"),
        (sign * F.col("age")).alias("age_sum"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = (total(name).alias(name) for name in ("users", "age_count", "age_sum"))
    return deltas.groupBy("nat").agg(*sum_exprs).filter(F.col("users") > 0)
