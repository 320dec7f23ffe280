"""Streaming aggregations over event-time windows.

Windows never close, so late messages are always counted. Each micro-batch appends its partial aggregates
to a table that grows by a few rows per hour, regardless of message volume.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.operators.profiles import (
    get_accepted_deliveries,
    is_complete,
    parse_profile_fields,
)
from rosterflow.schemas import DOUBLE, LONG, SEND_ORDER, TEXT, TIMESTAMP, build_struct
from rosterflow.sinks.tables import BatchTable
from rosterflow.streaming.repeats import run_deduplicated_stream

MAX_REJECT_RATE = 0.25
MIN_MESSAGES_FOR_ALERT = 5

_HOURLY_SCHEMA = build_struct(
    window_start=TIMESTAMP, nat=TEXT, user_count=LONG, age_count=LONG, age_sum=LONG
)
_WINDOW_SCHEMA = build_struct(window_start=TIMESTAMP, messages=LONG, rejected=LONG)
_ALERT_SCHEMA = build_struct(_WINDOW_SCHEMA, reject_share=DOUBLE)


def stream_hourly_nationalities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute streaming profile counts and average age per hour and nationality."""
    return keep_hourly_nationalities(
        spark,
        build_replay_config(spark, data_dir, out_dir, "stream_hourly_nationalities"),
    )


def keep_hourly_nationalities(spark: SparkSession, config: Config) -> DataFrame:
    """Incrementally update the hourly table. Each micro-batch writes only the hours it affects."""
    table = _open_hourly_table(spark, config.out_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = batch_df.groupBy(F.window("msg_ts", "1 hour"), "nat").agg(
            F.count("*").alias("user_count"),
            F.count("age").alias("age_count"),
            F.sum("age").alias("age_sum"),
        )
        table.append(
            hourly_df.withColumn("window_start", F.col("window.start")),
            batch_id,
            is_merged=True,
        )

    profiles_df = get_accepted_deliveries(config.topic.stream(spark), "nat", "age")
    run_deduplicated_stream(profiles_df, write_batch, config, "hourly_nationalities")
    return read_hourly_nationalities(spark, config.out_dir)


def read_hourly_nationalities(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the hourly aggregates written by `keep_hourly_nationalities`."""
    avg_age = F.try_divide("age_sum", "age_count").alias("avg_age")
    return (
        _open_hourly_table(spark, out_dir)
        .read()
        .select("window_start", "nat", "user_count", avg_age)
    )


def stream_reject_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on one-hour windows, sliding every 15 minutes, whose reject rate exceeds the threshold."""
    return keep_reject_alerts(
        spark, build_replay_config(spark, data_dir, out_dir, "stream_reject_alerts")
    )


def keep_reject_alerts(
    spark: SparkSession, config: Config, max_share: float = MAX_REJECT_RATE
) -> DataFrame:
    """Overwrite the alert table after each micro-batch, so alerts invalidated by later messages are cleared."""
    counts_table = BatchTable(
        spark,
        f"{config.out_dir}/reject_counts",
        _WINDOW_SCHEMA,
        partial(_sum_by_key, ["window_start"]),
    )
    alerts_table = BatchTable(spark, f"{config.out_dir}/reject_alerts", _ALERT_SCHEMA)
    is_alert = (F.col("messages") >= MIN_MESSAGES_FOR_ALERT) & (
        F.col("reject_share") > max_share
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_counts_df = batch_df.groupBy(
            F.window("msg_ts", "60 minutes", "15 minutes")
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        counts_table.append(
            window_counts_df.withColumn("window_start", F.col("window.start")),
            batch_id,
            is_merged=True,
        )
        reject_rates_df = counts_table.read().withColumn(
            "reject_share", F.col("rejected") / F.col("messages")
        )
        alerts_table.replace(reject_rates_df.filter(is_alert), batch_id)

    deliveries_df = parse_profile_fields(config.topic.stream(spark), ()).select(
        *SEND_ORDER, is_complete().alias("accepted")
    )
    run_deduplicated_stream(deliveries_df, write_batch, config, "reject_alerts")
    return alerts_table.read()


def _open_hourly_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{out_dir}/hourly_nationalities",
        _HOURLY_SCHEMA,
        partial(_sum_by_key, ["window_start", "nat"]),
    )


def _sum_by_key(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )
