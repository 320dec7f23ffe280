"""Jobs that parse component log files and summarize their errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.logs import assemble_log_entries, get_error_lines
from rosterflow.session import resolve_output_dir
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_table


def log_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw log lines and write them as entries with a timestamp, level and continuation lines."""
    parsed = assemble_log_entries(read_table(spark, data_dir, "log_lines"))
    return publish(
        parsed, f"{resolve_output_dir(spark, out_dir, 'log_parse')}/log_entries"
    )


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logged errors by day, component and signature (the first line with numbers replaced by '#')."""
    signature = F.regexp_replace(
        F.substring_index("text", "\n", 1), "[0-9]+", "#"
    ).alias("signature")
    errors = get_error_lines(read_table(spark, data_dir, "log_lines"))
    return errors.groupBy(
        F.to_date("logged_at").alias("log_date"), "component", signature
    ).agg(
        F.count("*").alias("entries"),
        F.count_distinct("log_file").alias("files"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
