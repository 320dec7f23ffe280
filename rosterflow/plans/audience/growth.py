"""Daily user growth metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators.profiles import get_accepted_messages
from rosterflow.sources.tables import read_messages, read_table


def daily_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning users per day. A user is new on their first day, unless already stored.

    Both windows run after the daily aggregation, so each window partition has at most one row per day.
    """
    profiles = get_accepted_messages(read_messages(spark, data_dir), "email")
    user_activity = profiles.groupBy(
        "email", F.to_date("msg_ts").alias("msg_date")
    ).count()
    stored = read_table(spark, data_dir, "stored_profiles").select(
        "email", F.lit(True).alias("is_stored")
    )
    is_new = (F.col("msg_date") == F.col("first_date")) & F.col("is_stored").isNull()
    daily_counts = (
        user_activity.withColumn(
            "first_date", F.min("msg_date").over(Window.partitionBy("email"))
        )
        .join(stored, "email", "left")
        .groupBy("msg_date")
        .agg(
            F.sum("count").alias("messages"),
            F.count("*").alias("active_users"),
            F.count_if(is_new).alias("new_users"),
        )
    )
    return daily_counts.withColumns(
        {
            "returning_users": F.col("active_users") - F.col("new_users"),
            "total_new_users": F.sum("new_users").over(Window.orderBy("msg_date")),
        }
    )
