"""Historical daily snapshots of the dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.schemas import SEND_ORDER
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages


def daily_dashboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and average age per nationality as of the end of every day with traffic.

    Uses running sums of deltas to avoid one row per user per day: a profile is added on the day it arrives
    and subtracted on the day it is superseded. Each window partition has at most one row per day.
    """
    deliveries = get_accepted_deliveries(
        read_messages(spark, data_dir), "email", "nat", "age"
    )
    deltas = materialize(
        _compute_daily_deltas(
            deliveries.withColumn("snapshot_date", F.to_date("msg_ts"))
        )
    )

    # Safe to broadcast: at most one row per calendar day.
    days = deltas.select("snapshot_date").distinct()
    days = F.broadcast(
        days.withColumn(
            "day_no", F.row_number().over(Window.orderBy(F.desc("snapshot_date")))
        )
    )

    # Days are numbered newest first, so the last running total is forward-filled through day 1.
    nat_window = Window.partitionBy("nat").orderBy("snapshot_date")
    running_totals = deltas.join(days, "snapshot_date").select(
        "nat",
        F.sum("users").over(nat_window).alias("users"),
        F.try_divide(
            F.sum("age_sum").over(nat_window), F.sum("age_count").over(nat_window)
        ).alias("avg_age"),
        F.sequence("day_no", F.lead("day_no", 1, 0).over(nat_window) + 1).alias(
            "valid_on"
        ),
    )
    snapshots = running_totals.filter(F.col("users") > 0).withColumn(
        "day_no", F.explode("valid_on")
    )
    return snapshots.join(days, "day_no").select(
        "snapshot_date", "nat", "users", "avg_age"
    )


def _compute_daily_deltas(deliveries: DataFrame) -> DataFrame:
    end_of_day = greatest_per_key(deliveries, ["email", "snapshot_date"], SEND_ORDER)
    replaced_on = F.lead("snapshot_date").over(
        Window.partitionBy("email").orderBy("snapshot_date")
    )
    deltas = end_of_day.withColumn("replaced_on", replaced_on).selectExpr(
        "nat",
        "age",
        "stack(2, snapshot_date, 1L, replaced_on, -1L) as (snapshot_date, sign)",
    )
    sign = F.col("sign")
    return (
        deltas.dropna(subset="snapshot_date")
        .groupBy("nat", "snapshot_date")
        .agg(
            F.sum(sign).alias("users"),
            total(sign * F.col("age")).alias("age_sum"),
            total(F.when(F.col("age").isNotNull(), sign)).alias("age_count"),
        )
    )
