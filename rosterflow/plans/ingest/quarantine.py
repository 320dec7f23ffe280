"""Jobs that quarantine rejected messages and recover valid profiles from JSON wrappers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterflow.functions.json_text import json_skeleton, try_decode_utf8
from rosterflow.operators.profiles import (
    QUARANTINE_COLUMNS,
    flat,
    is_complete,
    get_quarantine_records,
    validate_deliveries,
    with_parsed_json,
)
from rosterflow.schemas import (
    FLAT_COLUMNS,
    POSITION_COLUMNS,
    PROFILE,
    TEXT,
    build_struct,
)
from rosterflow.session import cached, resolve_output_dir
from rosterflow.sinks.tables import publish, publish_all
from rosterflow.sources.tables import read_messages


def profile_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected message with its raw bytes, and return the rejection reasons and missing fields."""
    path = f"{resolve_output_dir(spark, out_dir, 'profile_quarantine')}/quarantine"
    return publish(_read_rejected_messages(spark, data_dir), path).drop("msg_value")


def quarantine_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover complete profiles from wrapped messages, and write the remaining messages to the quarantine."""
    with cached(unwrap_profiles(_read_rejected_messages(spark, data_dir))) as unwrapped:
        tables = {
            "recovered_profiles": unwrapped.filter(is_complete()).select(
                *POSITION_COLUMNS, "wrapper", *map(flat, FLAT_COLUMNS)
            ),
            "quarantine": unwrapped.filter(~is_complete()).select(*QUARANTINE_COLUMNS),
        }
        return publish_all(
            tables, resolve_output_dir(spark, out_dir, "quarantine_repair")
        )["recovered_profiles"]


def unwrap_profiles(quarantine: DataFrame) -> DataFrame:
    """Add the `wrapper` type and the `profile` nested one level inside it, if any.

    The profile is the first element of an array or of an object's `results`, or the content of a JSON string.
    """
    body = try_decode_utf8(F.col("msg_value"))
    first_char = F.regexp_extract(body, r"\A\s*(\S)", 1)
    wrapper = (
        F.when(first_char == "[", "array")
        .when(first_char == "{", "results")
        .when(first_char == '"', "string")
    )
    # Parsing as text unquotes a JSON string and returns any other well-formed value as JSON.
    parsed = with_parsed_json(
        quarantine.withColumn("wrapper", wrapper), "content", body, TEXT
    )

    def get_first_element(json: Column) -> Column:
        elements = F.when(
            F.col("wrapper") == "array", F.from_json(json, ArrayType(TEXT))
        )
        return F.get(
            elements.otherwise(
                F.from_json(json, build_struct(results=ArrayType(TEXT)))["results"]
            ),
            0,
        )

    content = F.col("content")
    # Check the JSON skeleton, where a string can't be mistaken for an object, to avoid unwrapping twice.
    contains_object = get_first_element(json_skeleton(content)).startswith("{")
    profile_json = F.when(F.col("wrapper") == "string", content).when(
        contains_object, get_first_element(content)
    )
    return with_parsed_json(parsed, "profile", profile_json, PROFILE).drop("content")


def _read_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_quarantine_records(
        validate_deliveries(read_messages(spark, data_dir), columns=())
    ).distinct()
