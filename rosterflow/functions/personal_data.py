"""Regex patterns for detecting fixed-format PII."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \b treats letters of every script as word characters; these boundaries are ASCII only.
# Placing the lookbehind after the digit avoids evaluating it at non-digit characters.
_FIRST_DIGIT = r"\d(?<![A-Za-z0-9_]\d)"
_WORD_END = r"(?![A-Za-z0-9_])"

# Anchor emails to the start of a run of local-part characters or the end of the previous match. This
# finds the same matches, in linear instead of quadratic time on a long run without an '@'.
_EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"

# Patterns by PII class, in redaction order.
PII_PATTERNS = {
    "email": _EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "ipv4": _FIRST_DIGIT + r"\d{0,2}\.\d{1,3}\.\d{1,3}\.\d{1,3}" + _WORD_END,
    "number16": _FIRST_DIGIT + r"\d{15}" + _WORD_END,
}

# A substring present in every match of a class. Checking it is much cheaper than the regex and rules out most text.
_PREFILTER_SUBSTRINGS = {"email": "@", "phone": "+1 ("}


def extract_pii_matches(text: Column, pii_class: str) -> Column:
    """Extract all matches of a PII class from left to right. Null text yields an empty array."""
    matches = F.regexp_extract_all(text, F.lit(PII_PATTERNS[pii_class]), 0)
    return F.when(
        text.contains(_PREFILTER_SUBSTRINGS.get(pii_class, "")), matches
    ).otherwise(F.array().cast("array<string>"))
