"""Dashboard aggregates over the whole topic. These count messages and are not deduplicated by email."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators.aggregates import (
    aggregate_ages,
    count_by_domain,
    count_by_nationality,
    share_of_total,
)
from rosterflow.operators.profiles import get_accepted_messages
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean reported age of accepted profiles, with the count and sum needed to merge averages."""
    return aggregate_ages(get_accepted_messages(read_messages(spark, data_dir), "age"))


def user_count_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted profiles per nationality."""
    return count_by_nationality(
        get_accepted_messages(read_messages(spark, data_dir), "nat")
    )


def common_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted profiles per email domain."""
    return count_by_domain(
        get_accepted_messages(read_messages(spark, data_dir), "email")
    )


def top_email_domains(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most common email domains with their rank and share of all accepted profiles."""
    counts = materialize(common_email_domains(spark, data_dir))
    sort_cols = [F.desc("domain_count"), "email_domain"]
    return (
        counts.orderBy(*sort_cols)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("domain_rank"),
            "email_domain",
            "domain_count",
            share_of_total(counts, "domain_count").alias("share"),
        )
    )
