"""Validation of reported ages against ages calculated from birthdates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import DEFAULT_AS_OF, age_on, parse_date_prefix
from rosterflow.operators.profiles import get_accepted_messages
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.tables import read_messages

STATUSES = ("ok", "mismatch", "missing", "future")


def check_ages(profiles: DataFrame, as_of: date) -> DataFrame:
    """Add `birth_date`, the `actual_age` on the `as_of` date, and the validation `status` of the reported age."""
    status = (
        F.when(F.col("birth_date") > F.lit(as_of), "future")
        .when(F.col("birth_date").isNull() | F.col("age").isNull(), "missing")
        .when(F.col("age") != F.col("actual_age"), "mismatch")
        .otherwise("ok")
    )
    return (
        profiles.withColumn("birth_date", parse_date_prefix("birthdate"))
        .withColumn("actual_age", age_on(F.col("birth_date"), as_of))
        .withColumn("status", status)
    )


def age_validation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recalculate the age of every accepted profile and flag mismatches with the reported age."""
    checked = check_ages(
        get_accepted_messages(read_messages(spark, data_dir), "birthdate", "age"), as_of
    )
    return checked.select(
        *POSITION_COLUMNS,
        "birth_date",
        F.col("age").alias("reported_age"),
        "actual_age",
        "status",
    )


def age_mismatch_report(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return validation status counts and the average reported and actual age per nationality."""
    checked = check_ages(
        get_accepted_messages(
            read_messages(spark, data_dir), "nat", "birthdate", "age"
        ),
        as_of,
    )
    return checked.groupBy("nat").agg(
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ),
        F.avg("age").alias("avg_reported_age"),
        F.avg("actual_age").alias("avg_actual_age"),
    )
