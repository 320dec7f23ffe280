"""Batch load of the topic, its intermediate stages, and source-to-sink reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_text import try_decode_utf8
from rosterflow.functions.numbers import total
from rosterflow.operators.aggregates import count_by_nationality
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.profiles import (
    get_accepted_deliveries,
    field,
    parse,
    get_quarantine_records,
    validate_deliveries,
)
from rosterflow.schemas import FLAT_COLUMNS, LEAF_PATHS, POSITION_COLUMNS
from rosterflow.session import cached, resolve_output_dir, run_together
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sinks.tables import publish, publish_all
from rosterflow.sources.tables import read_messages, read_table


class Unbalanced(RuntimeError):
    """Raised when a load's output counts don't reconcile with its input."""


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and body of every delivery as text, for manual inspection of the topic.

    Invalid UTF-8 decodes to null; `value_bytes` distinguishes an invalid body from a missing one.
    """
    return read_table(spark, data_dir, "profile_messages").select(
        "topic",
        *POSITION_COLUMNS,
        "msg_ts",
        try_decode_utf8(F.col("msg_key")).alias("key_text"),
        try_decode_utf8(F.col("msg_value")).alias("body_text"),
        F.octet_length("msg_value").cast("long").alias("value_bytes"),
    )


def profile_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into one column per leaf field of the schema, without checking completeness.

    If the body is not a well-formed JSON object, all leaf fields are null and `is_object` is false.
    """
    leaf_cols = (field(path).alias(path.replace(".", "_")) for path in LEAF_PATHS)
    parsed = parse(read_messages(spark, data_dir))
    return parsed.select(
        *POSITION_COLUMNS, F.col("profile").isNotNull().alias("is_object"), *leaf_cols
    ).distinct()


def profile_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the topic in one pass, writing complete profiles to a flat table and quarantining the rest.

    Redelivered messages are deduplicated. Returns the flat table.
    """
    out_dir = resolve_output_dir(spark, out_dir, "profile_ingest")
    with cached(
        validate_deliveries(read_messages(spark, data_dir)).distinct()
    ) as validated:
        return publish_all(_build_load_tables(validated), out_dir)["accepted_profiles"]


def sink_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the topic into all sinks, then count input and outputs independently and raise on a mismatch."""
    out_dir = resolve_output_dir(spark, out_dir, "sink_reconcile")
    messages = read_messages(spark, data_dir)
    store = ProfileStore(spark, out_dir)
    with cached(validate_deliveries(messages).distinct()) as validated:
        profiles = validated.filter("accepted")
        tables = {
            **_build_load_tables(validated),
            "nationality_counts": count_by_nationality(profiles),
        }
        written, _ = run_together(
            spark, lambda: publish_all(tables, out_dir), lambda: store.upsert(profiles)
        )
    report = publish(
        reconcile(messages, store=store.read(values=()), **written),
        f"{out_dir}/reconciliation",
    )
    require_balanced(report)
    return report


def reconcile(
    messages: DataFrame,
    accepted_profiles: DataFrame,
    quarantine: DataFrame,
    store: DataFrame,
    nationality_counts: DataFrame,
) -> DataFrame:
    """Return a single-row report comparing a load's input counts with those of its four outputs."""
    counts = union_by_name(
        messages.agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(*POSITION_COLUMNS).alias("messages"),
        ),
        get_accepted_deliveries(messages, "email").agg(
            F.count_distinct("email").alias("distinct_emails")
        ),
        accepted_profiles.agg(F.count_distinct(*POSITION_COLUMNS).alias("accepted")),
        quarantine.agg(F.count_distinct(*POSITION_COLUMNS).alias("rejected")),
        store.agg(F.count("*").alias("sink_rows")),
        nationality_counts.agg(total("user_count").alias("counted_users")),
    )
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns)).selectExpr(
        "*",
        "accepted - sink_rows as overwritten",
        "accepted + rejected = messages and sink_rows = distinct_emails and counted_users = accepted as balanced",
    )


def require_balanced(report: DataFrame) -> None:
    """Raise `Unbalanced` unless the single-row reconciliation report is balanced."""
    counts = report.first()
    if not counts.balanced:
        raise Unbalanced(f"the outputs don't account for the input: {counts.asDict()}")


def _build_load_tables(validated: DataFrame) -> dict[str, DataFrame]:
    return {
        "accepted_profiles": validated.filter("accepted").select(
            *POSITION_COLUMNS, *FLAT_COLUMNS
        ),
        "quarantine": get_quarantine_records(validated),
    }
