"""Pattern-based PII detection and redaction in free text."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.personal_data import PII_PATTERNS, extract_pii_matches
from rosterflow.operators.frames import labels, union_by_name, union_with_source
from rosterflow.operators.logs import assemble_log_entries
from rosterflow.operators.redaction import redact
from rosterflow.session import resolve_output_dir
from rosterflow.sinks.tables import publish, publish_all
from rosterflow.sources.tables import read_table, repartition_if_needed

# The consumer logs the full message after this marker.
_RECORD_MARKER = "got record: "


class TextTable(NamedTuple):
    """A table's name, free-text column and key columns."""

    name: str
    text: str
    keys: tuple[str, ...]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for text scanning, repartitioning by its keys if needed."""
        return repartition_if_needed(read_table(spark, data_dir, self.name), *self.keys)


LAKE_TABLES = (
    TextTable("documents", "text", ("doc_id",)),
    TextTable("pages", "html", ("page_id",)),
    TextTable("conversations", "text", ("conv_id", "turn")),
)
TEXT_TABLES = (
    *LAKE_TABLES,
    TextTable("log_lines", "line_text", ("log_file", "line_no")),
)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, phone numbers, network addresses and 16-digit numbers in each text table."""
    texts = union_with_source(
        {
            table.name: table.read(spark, data_dir).select(
                F.col(table.text).alias("text")
            )
            for table in TEXT_TABLES
        },
        "dataset",
    )
    text = F.col("text")
    match_structs = (
        F.struct(
            F.lit(name).alias("data_class"),
            extract_pii_matches(text, name).alias("found"),
        )
        for name in PII_PATTERNS
    )
    matches = texts.select("dataset", F.inline(F.array(*match_structs))).select(
        "dataset", "data_class", F.posexplode_outer("found").alias("match_no", "value")
    )
    # Count each input row once per data class: on its first match, or on the null emitted when it has none.
    value_counts = matches.groupBy("dataset", "data_class", "value").agg(
        F.count_if(F.zeroifnull("match_no") == 0).alias("rows"),
        F.count("value").alias("matches"),
    )
    report_keys = labels(
        spark, dataset=(table.name for table in TEXT_TABLES), data_class=PII_PATTERNS
    )
    return (
        union_by_name(value_counts, report_keys)
        .groupBy("dataset", "data_class")
        .agg(
            total("rows").alias("rows_scanned"),
            total(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("rows_hit"),
            total("matches").alias("matches"),
            F.count("value").alias("distinct_values"),
        )
    )


def lake_redaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of each lake table with PII redacted from its text, and return the union of the redacted texts."""
    redacted_tables = publish_all(
        {
            table.name: redact(table.read(spark, data_dir), table.text)
            for table in LAKE_TABLES
        },
        resolve_output_dir(spark, out_dir, "lake_redaction"),
    )
    aligned = {
        table.name: redacted_tables[table.name].withColumnsRenamed(
            {table.keys[0]: "record_id", table.text: "redacted"}
        )
        for table in LAKE_TABLES
    }
    return union_with_source(aligned, "dataset").select(
        "dataset", "record_id", "turn", "redacted", "replacements"
    )


def log_redaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the log entries with logged record payloads and contact details redacted."""
    message = F.col("message")
    had_record = message.contains(_RECORD_MARKER)
    without_record = F.concat(
        F.substring_index(message, _RECORD_MARKER, 1),
        F.lit(f"{_RECORD_MARKER}[record]"),
    )
    truncated_entries = assemble_log_entries(
        read_table(spark, data_dir, "log_lines"), until=_RECORD_MARKER
    ).withColumns(
        {
            "had_record": had_record,
            "redacted": F.when(had_record, without_record).otherwise(message),
        }
    )
    path = f"{resolve_output_dir(spark, out_dir, 'log_redaction')}/redacted_log_entries"
    redacted_entries = publish(
        redact(truncated_entries.drop("message"), "redacted"), path
    )
    return redacted_entries.select(
        "log_file", "line_no", "had_record", "replacements", "redacted"
    )
