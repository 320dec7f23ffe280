"""The dashboard's three aggregates, in a form that can be merged across batches."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.text import email_domain
from rosterflow.operators.frames import union_with_source

# Flattened input columns required by the aggregates.
AGGREGATE_INPUTS = ("age", "nat", "email")

CHART_NAMES = ("nationality_bar", "average_age", "domain_pie")

# Caption format for the dashboard's average age.
AGE_CAPTION = "Average Age: %.2f years"


class Aggregates(NamedTuple):
    """One DataFrame per aggregate collection. Field names match the collection names."""

    average_age: DataFrame
    user_count_by_nationality: DataFrame
    common_email_domains: DataFrame


def aggregate_ages(profiles: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean of non-null ages, plus the count and sum needed to merge means."""
    return profiles.groupBy(*keys).agg(
        F.try_divide(F.sum("age"), F.count("age")).alias("avg_age"),
        F.count("age").alias("age_count"),
        total("age").alias("age_sum"),
    )


def count_by_nationality(profiles: DataFrame, *keys: str) -> DataFrame:
    """Count profiles per nationality."""
    return profiles.groupBy(*keys, "nat").agg(F.count("*").alias("user_count"))


def count_by_domain(profiles: DataFrame, *keys: str) -> DataFrame:
    """Count profiles per email domain."""
    return profiles.groupBy(*keys, email_domain("email").alias("email_domain")).agg(
        F.count("*").alias("domain_count")
    )


def aggregate_profiles(profiles: DataFrame, *keys: str) -> Aggregates:
    """Compute all three aggregates, optionally grouped by `keys`."""
    return Aggregates(
        aggregate_ages(profiles, *keys),
        count_by_nationality(profiles, *keys),
        count_by_domain(profiles, *keys),
    )


def merge_aggregates(aggregates: Aggregates, *keys: str) -> DataFrame:
    """Re-aggregate each collection by `keys` and group label, and union the results into one DataFrame."""
    ages = aggregates.average_age.groupBy(*keys).agg(
        F.lit("all").alias("group_label"),
        total("age_count").alias("n"),
        F.try_divide(F.sum("age_sum"), F.sum("age_count")).alias("avg_age"),
    )

    def sum_counts(df: DataFrame, label_col: str, count_col: str) -> DataFrame:
        grouped = df.groupBy(*keys, F.col(label_col).alias("group_label"))
        return grouped.agg(
            F.sum(count_col).alias("n"), F.lit(None).cast("double").alias("avg_age")
        )

    merged = Aggregates(
        ages,
        sum_counts(aggregates.user_count_by_nationality, "nat", "user_count"),
        sum_counts(aggregates.common_email_domains, "email_domain", "domain_count"),
    )
    combined = union_with_source(merged._asdict(), "collection_name")
    return combined.select(*keys, "collection_name", "group_label", "n", "avg_age")


def share_of_total(df: DataFrame, amount_col: str) -> Column:
    """Return `amount_col` as a fraction of its sum over `df`, or null if that sum is 0."""
    return F.try_divide(F.col(amount_col), df.agg(F.sum(amount_col)).scalar())


def build_chart_tables(aggregates: Aggregates) -> dict[str, DataFrame]:
    """Build the dashboard's chart tables, keyed by chart name and merged across all batches."""
    tables = (
        _build_count_chart(aggregates.user_count_by_nationality, "nat", "user_count"),
        _build_age_chart(aggregates.average_age),
        _build_count_chart(
            aggregates.common_email_domains, "email_domain", "domain_count"
        ),
    )
    return {
        name: df.select(F.lit(name).alias("chart"), "*")
        for name, df in zip(CHART_NAMES, tables)
    }


def _build_count_chart(counts: DataFrame, label_col: str, count_col: str) -> DataFrame:
    totals = counts.groupBy(F.col(label_col).alias("group_label")).agg(
        F.sum(count_col).alias("amount")
    )
    return totals.select(
        "group_label",
        F.col("amount").cast("double"),
        share_of_total(totals, "amount").alias("share"),
        F.lit(None).cast("string").alias("caption"),
    )


def _build_age_chart(age_stats: DataFrame) -> DataFrame:
    valid_stats = age_stats.filter(
        (F.abs("avg_age") < float("inf")) & (F.col("age_count") > 0)
    )
    weighted_mean = F.try_divide(
        F.sum(F.col("avg_age") * F.col("age_count")), F.sum("age_count")
    )
    return valid_stats.agg(
        F.lit("all").alias("group_label"),
        weighted_mean.alias("amount"),
        F.lit(None).cast("double").alias("share"),
        F.when(
            weighted_mean.isNotNull(),
            F.format_string(AGE_CAPTION, F.bround(weighted_mean, 2)),
        ).alias("caption"),
    )
