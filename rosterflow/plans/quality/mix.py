"""Daily anomaly detection: distribution drift and spikes in missing fields."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators.aggregates import count_by_nationality, share_of_total
from rosterflow.operators.profiles import (
    get_accepted_messages,
    field,
    parse_profile_fields,
)
from rosterflow.plans.dashboard.collections import read_documents
from rosterflow.schemas import REQUIRED_FIELDS, SEND_ORDER
from rosterflow.session import materialize, run_together
from rosterflow.sources.tables import read_messages


def nationality_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between each day's nationality distribution and the collection's history.

    Both distributions sum to 1, so the distance equals the sum of the positive differences between daily
    and historical shares. Nationalities that are absent on a given day therefore need no row.
    """
    documents = read_documents(spark, data_dir).user_count_by_nationality.filter(
        F.col("user_count") > 0
    )
    profiles = get_accepted_messages(read_messages(spark, data_dir), "nat").withColumn(
        "msg_date", F.to_date("msg_ts")
    )
    historical_counts, daily_counts = run_together(
        spark,
        lambda: materialize(
            documents.groupBy("nat").agg(F.sum("user_count").alias("users"))
        ),
        lambda: materialize(count_by_nationality(profiles, "msg_date")),
    )
    baseline = historical_counts.select(
        "nat", share_of_total(historical_counts, "users").alias("usual_share")
    )
    # Safe to broadcast: at most one row per calendar day.
    daily_totals = F.broadcast(
        daily_counts.groupBy("msg_date").agg(F.sum("user_count").alias("messages"))
    )
    excess_share = F.greatest(
        F.col("user_count") / F.col("messages") - F.zeroifnull("usual_share"),
        F.lit(0.0),
    )
    daily_drift = (
        daily_counts.join(daily_totals, "msg_date")
        .join(baseline, "nat", "left")
        .groupBy("msg_date", "messages")
        .agg(
            F.sum(excess_share).alias("distance"),
            F.count_if(F.col("usual_share").isNull()).alias("new_labels"),
        )
    )
    return daily_drift.withColumn(
        "distance", F.when(historical_counts.exists(), F.col("distance"))
    )


def missing_field_spikes(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_missing: int = 5
) -> DataFrame:
    """Find days on which a required field's null rate spiked, for example after a bad upstream release.

    A spike is at least `min_missing` nulls at over `factor` times the rate on all other days. Only JSON objects count.
    """
    profiles = parse_profile_fields(read_messages(spark, data_dir), ()).dropna(
        subset="profile"
    )
    null_flags = profiles.select(
        *SEND_ORDER, *(field(name).isNull().alias(name) for name in REQUIRED_FIELDS)
    ).distinct()
    daily_counts = null_flags.groupBy(F.to_date("msg_ts").alias("msg_date")).agg(
        F.count("*").alias("messages"),
        *(F.count_if(name).alias(name) for name in REQUIRED_FIELDS)
    )

    def sum_over_other_days(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("field_name")) - F.col(column)

    null_rates = daily_counts.unpivot(
        ["msg_date", "messages"], list(REQUIRED_FIELDS), "field_name", "missing"
    ).select(
        "msg_date",
        "field_name",
        "messages",
        "missing",
        (F.col("missing") / F.col("messages")).alias("share"),
        F.try_divide(
            sum_over_other_days("missing"), sum_over_other_days("messages")
        ).alias("usual_share"),
    )
    return null_rates.filter(
        (F.col("missing") >= min_missing)
        & (F.col("share") > factor * F.col("usual_share"))
    )
