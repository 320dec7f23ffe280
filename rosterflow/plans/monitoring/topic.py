"""Topic health checks: partition skew and lost, late or resent messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.json_text import try_decode_utf8
from rosterflow.functions.numbers import total
from rosterflow.functions.text import is_filled
from rosterflow.functions.times import epoch_micros, millis_between
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.profiles import field, parse
from rosterflow.operators.sequences import (
    TIME_PER_BLOCK,
    order_by_counter,
    order_by_send_time,
    running_max,
    asof_join_min,
    with_previous,
)
from rosterflow.schemas import POSITION_COLUMNS, SEND_ORDER
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages, read_positions, read_table


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's load relative to the average, along with its most frequent key.

    A key always maps to the same partition, so a hot or constant key overloads one consumer.
    """
    messages = (
        read_table(spark, data_dir, "profile_messages")
        .select(*POSITION_COLUMNS, "msg_key")
        .distinct()
    )
    key, count = F.col("msg_key"), F.col("count")
    partition_stats = (
        messages.groupBy("msg_partition", key)
        .count()
        .groupBy("msg_partition")
        .agg(
            F.sum(count).alias("messages"),
            total(F.when(key.isNull(), count)).alias("unkeyed_messages"),
            F.count(key).alias("distinct_keys"),
            try_decode_utf8(
                F.min_by(key, F.when(key.isNotNull(), F.struct(-count, key)))
            ).alias("top_key"),
            F.max(F.when(key.isNotNull(), count).otherwise(0)).alias(
                "top_key_messages"
            ),
        )
    )
    # The unpartitioned window is safe because there is only one row per topic partition.
    return partition_stats.withColumn(
        "relative_load",
        F.col("messages") / F.avg("messages").over(Window.partitionBy()),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each partition, with the timestamps before and after each gap."""
    lagged = with_previous(
        read_positions(spark, data_dir),
        order_by_counter(["msg_partition"], "msg_offset"),
        ["msg_offset", "msg_ts"],
    )
    previous_offset = F.col("previous.msg_offset")
    current_offset = F.col("msg_offset")
    return lagged.filter(current_offset - 1 > previous_offset).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        F.col("previous.msg_ts").alias("before_ts"),
        F.col("msg_ts").alias("after_ts"),
    )


def late_messages(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Return messages more than `tolerance_seconds` older than a message at an earlier offset in their partition.

    The default tolerance is one dashboard refresh interval.
    """
    sent_at = F.col("msg_ts")
    high_water_ts = F.col("high_water_ts")
    positions = read_positions(spark, data_dir)
    with_high_water = running_max(
        positions,
        order_by_counter(["msg_partition"], "msg_offset"),
        "high_water_ts",
        sent_at,
    )
    late = with_high_water.filter(
        high_water_ts - sent_at > timedelta(seconds=tolerance_seconds)
    )
    return late.withColumn("late_ms", millis_between(sent_at, high_water_ts))


def resent_messages(
    spark: SparkSession, data_dir: str, sending_interval_seconds: int = 5
) -> DataFrame:
    """Find producer retries: duplicate payloads sent less than one sending interval after the previous copy.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    nonempty_messages = read_table(spark, data_dir, "profile_messages").filter(
        F.octet_length("msg_value") > 0
    )
    digests = nonempty_messages.select(
        *SEND_ORDER, F.unhex(F.sha2("msg_value", 256)).alias("digest")
    ).distinct()
    sent_at = F.col("msg_ts")
    previous_sent_at = F.col("previous.msg_ts")
    return (
        with_previous(digests, order_by_send_time("digest"), SEND_ORDER)
        .filter(
            sent_at - previous_sent_at < timedelta(seconds=sending_interval_seconds)
        )
        .select(
            *POSITION_COLUMNS,
            F.col("previous.msg_partition").alias("previous_partition"),
            F.col("previous.msg_offset").alias("previous_offset"),
            millis_between(previous_sent_at, sent_at).alias("gap_ms"),
        )
    )


def fetch_delivery_check(
    spark: SparkSession, data_dir: str, deadline_seconds: int = 60
) -> DataFrame:
    """Match each fetch to its account's first message at or after the fetch time and report the delivery status."""
    uuid = field("login.uuid").alias("uuid")
    has_uuid = is_filled(field("login.uuid"))
    messages = parse(read_messages(spark, data_dir), ["login.uuid"]).filter(has_uuid)
    grouped_messages = messages.groupBy(
        uuid, epoch_micros(F.col("msg_ts")).alias("micros")
    )
    first_messages = grouped_messages.agg(F.min(F.struct(*SEND_ORDER)).alias("message"))

    fetches = read_table(spark, data_dir, "fetched_users")
    traceable_fetches = fetches.filter(has_uuid).select(
        "fetch_id",
        "fetched_at",
        uuid,
        epoch_micros(F.col("fetched_at")).alias("micros"),
    )
    # Both sides have at most one row per account and microsecond, which bounds the rows per block even for hot keys.
    block_sizes = (
        duration // timedelta(microseconds=1)
        for duration in (timedelta(milliseconds=100), TIME_PER_BLOCK)
    )
    fetch_keys = traceable_fetches.select("uuid", "micros").distinct()
    next_messages = Lookup.of(
        asof_join_min(
            fetch_keys,
            materialize(first_messages),
            "uuid",
            "micros",
            "message",
            *block_sizes,
        )
    )
    matched = lookup_join(
        traceable_fetches, next_messages, ["uuid", "micros"], ["fetch_id"]
    )

    fetched_at = F.col("fetched_at")
    sent_at = F.col("message.msg_ts")
    status = (
        F.when(sent_at.isNull(), "lost")
        .when(sent_at - fetched_at <= timedelta(seconds=deadline_seconds), "delivered")
        .otherwise("delayed")
    )
    traced = matched.select(
        "fetch_id",
        status.alias("status"),
        "message.msg_partition",
        "message.msg_offset",
        millis_between(fetched_at, sent_at).alias("delay_ms"),
    )
    missing_uuid_status = F.when(F.col("profile").isNull(), "failed").otherwise(
        "untraceable"
    )
    return union_by_name(
        traced,
        fetches.filter(~has_uuid).select(
            "fetch_id", missing_uuid_status.alias("status")
        ),
    )
