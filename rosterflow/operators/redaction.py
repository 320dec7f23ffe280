"""Redact PII in text by replacing it with placeholders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.personal_data import PII_PATTERNS, extract_pii_matches


def redact(rows: DataFrame, column: str) -> DataFrame:
    """Replace each PII match in `column` with its data class in brackets, and add a `replacements` count.

    Patterns are applied in order, each to the output of the previous one. All other text is unchanged.
    """
    text, match_count = F.col(column), F.col("_found")
    rows = rows.withColumn("replacements", F.lit(0).cast("long"))
    for data_class, pattern in PII_PATTERNS.items():
        rows = rows.withColumn(
            "_found", F.size(extract_pii_matches(text, data_class))
        ).withColumns(
            {
                column: F.when(
                    match_count > 0, F.regexp_replace(text, pattern, f"[{data_class}]")
                ).otherwise(text),
                "replacements": F.col("replacements") + match_count,
            }
        )
    return rows.drop("_found")
