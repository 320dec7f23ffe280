"""User demographics by nationality, gender, age and location. These count users, not messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.times import DEFAULT_AS_OF, age_on, parse_date_prefix
from rosterflow.operators.aggregates import count_by_domain
from rosterflow.operators.profiles import get_latest_profiles
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages, read_table

_AGE_BAND_YEARS = 10
_MAX_AGE_BAND = 90


def current_user_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current user counts and age statistics by nationality and gender; a null in either marks a subtotal.

    The cube is built over a histogram of ages, which also makes the exact median cheap.
    """
    users = get_latest_profiles(read_messages(spark, data_dir), "nat", "gender", "age")
    age, user_count = F.col("age"), F.col("count")
    return (
        users.groupBy("nat", "gender", "age")
        .count()
        .cube("nat", "gender")
        .agg(
            F.sum(user_count).alias("users"),
            F.try_divide(
                F.sum(age * user_count), F.sum(F.when(age.isNotNull(), user_count))
            ).alias("avg_age"),
            F.min(age).alias("min_age"),
            F.max(age).alias("max_age"),
            F.percentile(age, 0.5, user_count).alias("median_age"),
        )
    )


def age_pyramid(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count stored users and stale stored ages by gender and ten-year band of recalculated age."""
    stored = read_table(spark, data_dir, "stored_profiles").withColumn(
        "birth_date", parse_date_prefix("birthdate")
    )
    actual_age = F.col("actual_age")
    band = F.when(actual_age >= _MAX_AGE_BAND, _MAX_AGE_BAND).otherwise(
        actual_age - actual_age % _AGE_BAND_YEARS
    )
    band_counts = (
        stored.withColumn("actual_age", age_on(F.col("birth_date"), as_of))
        .groupBy("gender", band.alias("band_start"))
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("age") != actual_age).alias("stale_ages"),
        )
    )
    share = F.col("users") / stored.agg(F.count("*")).scalar()
    return band_counts.select(
        "gender", "band_start", "users", share.alias("share"), "stale_ages"
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored users by country, state and city; `depth` is the number of location columns grouped by."""
    location_cols = ("country", "state", "city")
    pre_aggregated = (
        read_table(spark, data_dir, "stored_profiles")
        .groupBy(*location_cols, "nat")
        .agg(
            F.count("*").alias("users"),
            F.sum("age").alias("age_sum"),
            F.count("age").alias("age_count"),
            F.count_if(F.col("postcode").isNull()).alias("without_postcode"),
        )
    )
    rolled_up = pre_aggregated.rollup(*location_cols).agg(
        (len(location_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("users").alias("users"),
        F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("avg_age"),
        F.count_distinct("nat").alias("nationalities"),
        F.sum("without_postcode").alias("without_postcode"),
    )
    return rolled_up.select(
        "depth", *location_cols, "users", "avg_age", "nationalities", "without_postcode"
    )


def top_domains_per_nationality(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the most common email domains among the current users of each nationality."""
    users = get_latest_profiles(read_messages(spark, data_dir), "nat")
    counts = materialize(
        count_by_domain(users, "nat").withColumnRenamed("domain_count", "users")
    )
    totals = counts.groupBy("nat").agg(F.sum("users").alias("all_users"))
    # Spark applies the rank limit within each task first, so a task shuffles only `top` rows per nationality.
    rank = F.row_number().over(
        Window.partitionBy("nat").orderBy(F.desc("users"), "email_domain")
    )
    top_domains = counts.withColumn("domain_rank", rank).filter(
        F.col("domain_rank") <= top
    )
    return top_domains.join(totals, "nat").select(
        "nat",
        "domain_rank",
        "email_domain",
        "users",
        (F.col("users") / F.col("all_users")).alias("share"),
    )
