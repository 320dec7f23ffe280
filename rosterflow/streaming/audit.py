"""The audit consumer: a second, independent reader that records the parse outcome of every delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.functions.json_text import try_decode_utf8
from rosterflow.functions.numbers import total
from rosterflow.operators.profiles import parse
from rosterflow.schemas import (
    LONG,
    POSITION_COLUMNS,
    MESSAGE_METADATA,
    TEXT,
    build_struct,
)
from rosterflow.sinks.tables import BatchTable
from rosterflow.streaming.runner import run_stream

_AUDIT_SCHEMA = build_struct(
    MESSAGE_METADATA, topic=TEXT, value_bytes=LONG, outcome=TEXT
)

# Maps each outcome to its count column in the report.
_OUTCOME_COLUMNS = {
    "null_body": "null_bodies",
    "empty_body": "empty_bodies",
    "undecodable": "undecodable",
    "json_object": "json_objects",
    "other": "other_bodies",
}


def topic_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drain the topic, record every delivery, and report the parse outcomes per partition."""
    return run_audit_stream(
        spark, build_replay_config(spark, data_dir, out_dir, "topic_audit")
    )


def run_audit_stream(spark: SparkSession, config: Config) -> DataFrame:
    """Append each delivery's metadata and outcome, but never its body, to the audit table, and return the report."""
    audit_table = BatchTable(spark, f"{config.out_dir}/audit_records", _AUDIT_SCHEMA)
    body = F.col("msg_value")
    outcome = (
        F.when(F.col("profile").isNotNull(), "json_object")
        .when(body.isNull(), "null_body")
        .when(F.octet_length(body) == 0, "empty_body")
        .when(try_decode_utf8(body).isNull(), "undecodable")
        .otherwise("other")
    )
    deliveries = parse(config.topic.stream(spark), paths=()).select(
        "topic",
        *POSITION_COLUMNS,
        "msg_ts",
        F.octet_length(body).cast("long").alias("value_bytes"),
        outcome.alias("outcome"),
    )
    run_stream(deliveries, audit_table.append, config, "audit")
    return build_audit_report(audit_table.read())


def build_audit_report(records: DataFrame) -> DataFrame:
    """Aggregate the audit records per partition. Only `deliveries` includes duplicates."""
    messages = records.groupBy(*records.columns).count()
    return messages.groupBy("topic", "msg_partition").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(column)
            for outcome, column in _OUTCOME_COLUMNS.items()
        ),
        total("value_bytes").alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
