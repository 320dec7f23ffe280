"""Reconciliation of the store with the topic, and validation of its data contract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import is_blank, concat_matching_names
from rosterflow.functions.times import parse_date_prefix
from rosterflow.operators.frames import union_with_source
from rosterflow.operators.profiles import get_accepted_deliveries, get_latest_profiles
from rosterflow.schemas import POSITION_COLUMNS, VALUE_COLUMNS
from rosterflow.sources.tables import read_validated_table, read_messages, read_table


def store_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored row with the latest message for its email, and list the columns that differ.

    A mismatch has the status `store_newer` if the row was written after that message, and `stale` otherwise.
    """
    values = F.struct(*VALUE_COLUMNS)
    latest = get_latest_profiles(read_messages(spark, data_dir), *VALUE_COLUMNS)
    expected = latest.select("email", "msg_ts", values.alias("expected"))
    stored = read_table(spark, data_dir, "stored_profiles").select(
        "email", "written_at", values.alias("stored")
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "store_only")
        .when(F.col("stored") == F.col("expected"), "equal")
        .when(F.col("written_at") > F.col("msg_ts"), "store_newer")
        .otherwise("stale")
    )
    differing_columns = concat_matching_names(
        {
            name: F.expr(f"stored.{name} is distinct from expected.{name}")
            for name in VALUE_COLUMNS
        }
    )
    exists_in_both = F.col("stored").isNotNull() & F.col("expected").isNotNull()
    return expected.join(stored, "email", "full").select(
        "email",
        status.alias("status"),
        F.when(exists_in_both, differing_columns).alias("differing_columns"),
    )


def store_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming and stored profiles that violate each rule of the store's data contract.

    Raises if a flat column is missing from the stored table or has the wrong type.
    """
    rules = _violation_conditions()
    violation_flags = [condition.alias(name) for name, condition in rules.items()]
    incoming = get_accepted_deliveries(
        read_messages(spark, data_dir), "email", "nat", "age", "birthdate"
    )
    flagged = {
        "incoming": incoming.select(*POSITION_COLUMNS, *violation_flags).distinct(),
        "stored": read_validated_table(spark, data_dir, "stored_profiles").select(
            *violation_flags
        ),
    }
    counts = [
        F.count("*").alias("rows_checked"),
        *(F.count_if(name).alias(name) for name in rules),
    ]
    totals = union_with_source(
        {dataset: df.agg(*counts) for dataset, df in flagged.items()}, "dataset"
    )
    per_rule = totals.unpivot(
        ["dataset", "rows_checked"], list(rules), "rule_name", "violations"
    )
    return per_rule.select("dataset", "rule_name", "rows_checked", "violations")


def _violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. Null values never count as violations."""
    return {
        "blank_key": is_blank("email"),
        "email_form": ~F.col("email").rlike(r"\A[^@]++@[^@]++\z"),
        "nat_length": F.length("nat") != 2,
        "negative_age": F.col("age") < 0,
        "birthdate_form": F.col("birthdate").isNotNull()
        & parse_date_prefix("birthdate").isNull(),
    }
