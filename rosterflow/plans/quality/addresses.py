"""Postal address formatting and recovery of postcodes that don't fit the integer column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_text import quote_numbers
from rosterflow.functions.numbers import count_true
from rosterflow.functions.text import is_blank
from rosterflow.operators.profiles import (
    get_accepted_messages,
    field,
    flat,
    is_complete,
    parse_profile_fields,
)
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.tables import read_messages

ADDRESS_PARTS = ("street", "city", "state", "postcode", "country")


def full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-line postal address for each accepted profile from its non-null address parts."""
    parts = [F.col(name).cast("string") for name in ADDRESS_PARTS]
    return get_accepted_messages(
        read_messages(spark, data_dir), "email", *ADDRESS_PARTS
    ).select(
        *POSITION_COLUMNS,
        "email",
        F.concat_ws(", ", *parts).alias("address"),
        count_true(*(part.isNotNull() for part in parts)).alias("parts_present"),
    )


def postcode_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the original text of postcodes sent as strings or as numbers that aren't 32-bit integers."""
    parsed = parse_profile_fields(
        read_messages(spark, data_dir), ["email", "country", "postcode"]
    )
    null_postcodes = parsed.filter(is_complete() & field("location.postcode").isNull())
    body = F.col("msg_value").cast("string")
    variant_postcodes = null_postcodes.withColumn(
        "sent", F.explode(F.array(_parse_postcode(body, "variant")))
    )
    json_type = F.schema_of_variant("sent")
    raw_number = _parse_postcode(quote_numbers(body), "string")
    postcode_text = F.when(
        json_type == "STRING", F.col("sent").cast("string")
    ).otherwise(raw_number)
    recovered = variant_postcodes.filter(
        json_type.rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)")
    ).select(
        *POSITION_COLUMNS,
        flat("email"),
        flat("country"),
        postcode_text.alias("postcode_text"),
    )
    postcode_kind = (
        F.when(is_blank("postcode_text"), "blank")
        .when(F.col("postcode_text").rlike(r"\A[0-9]++\z"), "digits")
        .otherwise("text")
    )
    return recovered.distinct().withColumn("postcode_kind", postcode_kind)


def _parse_postcode(json: Column, data_type: str) -> Column:
    return F.from_json(json, f"location struct<postcode: {data_type}>")["location"][
        "postcode"
    ]
