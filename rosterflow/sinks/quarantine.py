"""Quarantine table for rejected messages and their raw payloads."""

from pyspark.sql import SparkSession

from rosterflow.schemas import BINARY, LONG, MESSAGE_METADATA, TEXT, build_struct
from rosterflow.sinks.tables import BatchTable

_QUARANTINE_SCHEMA = build_struct(
    MESSAGE_METADATA,
    reason=TEXT,
    missing_fields=TEXT,
    value_bytes=LONG,
    msg_value=BINARY,
)


def open_quarantine_table(spark: SparkSession, out_dir: str) -> BatchTable:
    """Return the quarantine table under `out_dir`."""
    return BatchTable(spark, f"{out_dir}/quarantine", _QUARANTINE_SCHEMA)
