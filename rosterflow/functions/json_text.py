"""Column expressions for raw message bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

# Parser options that disable Spark's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def try_decode_utf8(body: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    text = body.cast("string")
    # Only valid UTF-8 is unchanged by a decode/encode round trip. This is twice as fast as `try_validate_utf8`.
    return F.when(F.format_string("%s", text) == text, text)


def decode_utf8_lossy(body: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def quote_numbers(json: Column) -> Column:
    """Quote every number in well-formed JSON so that parsing preserves its original formatting."""
    return F.regexp_replace(
        json, rf'"({_STRING_CONTENT})"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )


def json_skeleton(json: Column) -> Column:
    """Empty the string values and zero the small integers in well-formed JSON, preserving keys and value types.

    Bodies with the same structure and formatting share a skeleton, which contains none of their string values.
    """
    masked_json = F.regexp_replace(
        json, rf'"(?:({_STRING_CONTENT})"(?=\s*+:)|{_STRING_CONTENT}")', '"$1"'
    )
    return F.regexp_replace(
        masked_json, r'":(?<=[a-z]":)\s*+-?[0-9]{1,9}(?=[\s,}])', '":0'
    )


def build_schema_regex(data_type: DataType) -> str:
    """Build a regex that matches well-formed JSON only if all its keys and values conform to `data_type`.

    The regex is conservative: escaped keys and ten-digit integers don't match, although they may conform.
    """
    if isinstance(data_type, StructType):
        members = "|".join(
            rf'{field.name}"\s*+:\s*+{build_schema_regex(field.dataType)}'
            for field in data_type
        )
        return rf'(?:\{{(?:[\s,]*+"(?:{members}))*+\s*+\}}|null)'
    return (
        r"(?:-?[0-9]{1,9}+|null)"
        if isinstance(data_type, IntegerType)
        else rf'(?:"{_STRING_CONTENT}"|null)'
    )


def unescape_unicode(text: Column) -> Column:
    """Decode `\\uXXXX` escapes in free text.

    If the text contains such escapes, its quotes, control characters and other backslashes are replaced with spaces.
    """
    sanitized = F.regexp_replace(text, r'["\x00-\x1f]|\\(?!u[0-9a-fA-F]{4})', " ")
    decoded = F.get(
        F.from_json(F.concat(F.lit('["'), sanitized, F.lit('"]')), "array<string>"), 0
    )
    return F.when(text.contains("\\u"), decoded).otherwise(text)
