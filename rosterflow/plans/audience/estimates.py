"""Approximate aggregates that use bounded-size, mergeable sketches to avoid shuffling every email, age or domain."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.text import email_domain
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.profiles import get_accepted_messages, get_accepted_deliveries
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.session import materialize, resolve_output_dir
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_messages

# 2^14 HyperLogLog registers: 16 KB at most, for a standard error below 1%.
_REGISTER_BITS = 14

# The relative rank error of the age quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# The frequent-items sketch keeps this many counters for every item that could reach the threshold.
_COUNTERS_PER_ITEM = 40


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact message counts and approximate distinct emails per nationality, plus a total row with null `nat`."""
    deliveries = get_accepted_deliveries(read_messages(spark, data_dir), "nat", "email")
    messages = deliveries.select(
        *POSITION_COLUMNS, "nat", _email_hash().alias("user")
    ).distinct()
    user_sketch = F.hll_sketch_agg("user", _REGISTER_BITS).alias("users")
    per_nat = materialize(
        messages.groupBy("nat").agg(F.count("*").alias("messages"), user_sketch)
    )
    overall = per_nat.agg(
        total("messages").alias("messages"), F.hll_union_agg("users").alias("users")
    )
    return union_by_name(per_nat, overall).select(
        "nat", "messages", F.hll_sketch_estimate("users").alias("approx_users")
    )


def approx_rolling_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one HLL sketch of users per day, and estimate daily, seven-day and cumulative distinct users.

    The sketches contain no emails, so they can be retained after the messages have been deleted.
    """
    deliveries = get_accepted_deliveries(read_messages(spark, data_dir), "email")
    sketches = deliveries.groupBy(F.to_date("msg_ts").alias("msg_date")).agg(
        F.hll_sketch_agg(_email_hash(), _REGISTER_BITS).alias("users")
    )
    return estimate_rolling_users(
        publish(
            sketches,
            f"{resolve_output_dir(spark, out_dir, 'approx_rolling_users')}/daily_users",
        )
    )


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, seven-day and cumulative distinct users from one `users` sketch per `msg_date`."""
    date_window = Window.orderBy(F.unix_date("msg_date"))
    return sketches.select(
        "msg_date",
        F.hll_sketch_estimate("users").alias("users_day"),
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(date_window.rangeBetween(-6, 0))
        ).alias("users_week"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(date_window)).alias(
            "users_total"
        ),
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of reported age per nationality."""
    ages = get_accepted_messages(read_messages(spark, data_dir), "nat", "age").dropna(
        subset="age"
    )
    quantiles = F.percentile_approx("age", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return ages.groupBy("nat").agg(
        F.count("*").alias("age_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
    )


def approx_frequent_domains(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return all email domains with at least `min_share` of the messages, and none with less than half of that.

    The sketch's error is below a tenth of `min_share`, so a threshold between the two bounds satisfies both.
    """
    deliveries = get_accepted_deliveries(read_messages(spark, data_dir), "email")
    messages = deliveries.select(
        *POSITION_COLUMNS, email_domain("email").alias("email_domain")
    ).distinct()
    top_k = math.ceil(2 / min_share)
    summary = messages.agg(
        F.expr(
            f"approx_top_k(email_domain, {top_k}, {top_k * _COUNTERS_PER_ITEM})"
        ).alias("frequent"),
        F.count("*").alias("total_messages"),
    )
    domains = summary.selectExpr(
        "inline(frequent) as (email_domain, approx_count)", "total_messages"
    )
    return domains.filter(
        F.col("approx_count") >= 0.75 * min_share * F.col("total_messages")
    )


def _email_hash() -> Column:
    # Hash first because the sketch skips empty strings, which must count as an email here.
    return F.xxhash64("email")
