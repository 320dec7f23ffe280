"""Gap-based sessionization of each topic partition's traffic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.functions.numbers import total
from rosterflow.functions.times import time_bucket_index
from rosterflow.schemas import LONG, POSITION_COLUMNS, TIMESTAMP, build_struct
from rosterflow.sinks.tables import BatchTable
from rosterflow.streaming.repeats import run_deduplicated_stream

# A consumer considers the topic idle after three empty five-second polls.
SESSION_GAP = timedelta(seconds=15)

_SESSION_SCHEMA = build_struct(
    msg_partition=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    messages=LONG,
    value_bytes=LONG,
)


def stream_idle_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each partition's traffic into sessions separated by more than 15 seconds of inactivity."""
    return keep_sessions(
        spark, build_replay_config(spark, data_dir, out_dir, "stream_idle_sessions")
    )


def keep_sessions(
    spark: SparkSession, config: Config, idle_limit: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge every micro-batch into the session table. A late message can extend a session or merge two.

    Spark's built-in session windows are final once the watermark passes. Instead, each batch appends
    its own sessions and the table merges adjacent ones, so no batch rewrites the history.
    """
    messages = config.topic.stream(spark).selectExpr(
        *POSITION_COLUMNS,
        "msg_ts as first_ts",
        "msg_ts as last_ts",
        "bigint(octet_length(msg_value)) as value_bytes",
    )
    intervals = messages.withColumn("messages", F.lit(1).cast("long"))
    run_deduplicated_stream(
        intervals, _table(spark, config.out_dir, idle_limit).append, config, "sessions"
    )
    return read_sessions(spark, config.out_dir, idle_limit)


def read_sessions(
    spark: SparkSession, out_dir: str, idle_limit: timedelta = SESSION_GAP
) -> DataFrame:
    """Read the sessions written by `keep_sessions`, merging those that cross midnight.

    Sessions are stored per day. Only a day's first and last sessions can continue into an adjacent day.
    """
    day = _day_number(F.col("first_ts"))
    is_within_day = (_day_number(F.col("first_ts") - idle_limit) == day) & (
        _day_number(F.col("last_ts") + idle_limit) == day
    )
    sessions = _table(spark, out_dir, idle_limit).read()
    return _merge_intervals(
        sessions.withColumn("day", F.when(is_within_day, day)), idle_limit
    )


def _table(spark: SparkSession, out_dir: str, idle_limit: timedelta) -> BatchTable:
    def merge_daily_intervals(intervals: DataFrame) -> DataFrame:
        # Intervals that start in the same time bucket of width `idle_limit` belong to one session, so they are
        # pre-aggregated before the shuffle. This leaves one row per bucket and day, however busy a partition is.
        start_ts = F.col("first_ts")
        return _merge_intervals(
            _aggregate_intervals(
                intervals.withColumn("day", _day_number(start_ts)),
                time_bucket_index(start_ts, idle_limit),
            ),
            idle_limit,
        )

    return BatchTable(
        spark, f"{out_dir}/sessions", _SESSION_SCHEMA, merge_daily_intervals
    )


def _day_number(timestamp: Column) -> Column:
    return time_bucket_index(timestamp, timedelta(days=1))


def _merge_intervals(intervals: DataFrame, idle_limit: timedelta) -> DataFrame:
    """Merge intervals within each partition and `day` that overlap or are at most `idle_limit` apart."""
    window = Window.partitionBy("msg_partition", "day").orderBy("first_ts")
    previous_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = intervals.withColumn(
        "opens", F.col("first_ts") - previous_max_end > idle_limit
    ).withColumn(
        "session",
        F.count_if("opens").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return _aggregate_intervals(sessionized, F.col("session")).select(
        *_SESSION_SCHEMA.names
    )


def _aggregate_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return intervals.groupBy("msg_partition", "day", group_key).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("messages").alias("messages"),
        total("value_bytes").alias("value_bytes"),
    )
