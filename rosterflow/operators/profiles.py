"""Decode, parse, validate and flatten raw messages into profiles.

Parsing is the most expensive step of almost every job, so callers specify the columns they need and
the parser skips the rest. Functions that don't deduplicate deliveries also work on streams.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rosterflow.functions.json_text import STRICT_JSON_OPTIONS, try_decode_utf8
from rosterflow.functions.text import concat_matching_names, concat_with_spaces
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.schemas import (
    BOOLEAN,
    FLAT_COLUMNS,
    LEAF_PATHS,
    POSITION_COLUMNS,
    PROFILE,
    REQUIRED_FIELDS,
    SEND_ORDER,
    TEXT,
    prune_schema,
    build_struct,
)

# Source leaf fields of each flat column. Multiple fields are concatenated with spaces.
FLAT_COLUMN_SOURCES = {
    "gender": ("gender",),
    "full_name": ("name.title", "name.first", "name.last"),
    "birthdate": ("dob.date",),
    "age": ("dob.age",),
    "street": ("location.street.number", "location.street.name"),
    "city": ("location.city",),
    "state": ("location.state",),
    "country": ("location.country",),
    "postcode": ("location.postcode",),
    "timezone": ("location.timezone.offset", "location.timezone.description"),
    "email": ("email",),
    "nat": ("nat",),
}

QUARANTINE_COLUMNS = (
    *POSITION_COLUMNS,
    "msg_ts",
    "reason",
    "missing_fields",
    "value_bytes",
    "msg_value",
)

# Randomly generated on each run so that a message body can't forge it.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"


def with_parsed_json(
    rows: DataFrame, name: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse `text` into the column `name`, which is null unless `text` is exactly one JSON value of type `schema`.

    Spark's parser is lenient in two ways. First, it ignores trailing content, so the text is wrapped in a
    two-element array whose second element is only reached if there is none. The wrapper's key and that element
    hold a sentinel, so the input can't close the wrapper or inject another. Second, it treats a syntax error
    inside a field like a type mismatch, so records flagged as corrupt are parsed again to check their syntax.
    """
    if (
        rows.sparkSession.conf.get("spark.sql.json.enablePartialResults").lower()
        != "true"
    ):
        raise RuntimeError(
            "spark.sql.json.enablePartialResults must be on, or one mistyped field voids its neighbours"
        )

    is_object = isinstance(schema, StructType)

    def parse_wrapped(data_type: DataType) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            text,
            F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
        )
        options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
        return F.from_json(
            wrapped,
            build_struct(**{_SENTINEL_KEY: ArrayType(data_type)}, fault=TEXT),
            options,
        )

    def unwrap_if_valid(parsed: Column) -> Column:
        payload = F.get(parsed[_SENTINEL_KEY], 0)
        sentinel = F.get(parsed[_SENTINEL_KEY], 1)
        has_sentinel = (
            sentinel[_SENTINEL_KEY] if is_object else sentinel.contains(_SENTINEL_KEY)
        )
        is_well_formed = (
            parsed["fault"].isNull() | parse_wrapped(build_struct())["fault"].isNull()
        )
        value = (
            F.struct(*(payload[name].alias(name) for name in schema.names))
            if is_object
            else payload
        )
        return F.when(has_sentinel & payload.isNotNull() & is_well_formed, value)

    element_type = (
        build_struct(schema, **{_SENTINEL_KEY: BOOLEAN}) if is_object else schema
    )
    # Exploding a single-element array prevents every downstream filter from parsing the text again.
    return rows.withColumn(
        name,
        F.explode(F.transform(F.array(parse_wrapped(element_type)), unwrap_if_valid)),
    )


def parse(messages: DataFrame, paths: Iterable[str] = LEAF_PATHS) -> DataFrame:
    """Parse the given fields of the body into `profile`, which is null unless the body is a UTF-8 JSON object.

    Keys are case-sensitive, unknown keys are ignored, and values that don't match their field's type become null.
    """
    return with_parsed_json(
        messages,
        "profile",
        try_decode_utf8(F.col("msg_value")),
        prune_schema(PROFILE, paths),
    )


def parse_profile_fields(
    messages: DataFrame, columns: Iterable[str], paths: Iterable[str] = ()
) -> DataFrame:
    """Parse only the required fields, the source fields of the flat `columns` and any additional `paths`."""
    return parse(
        messages,
        [
            *REQUIRED_FIELDS,
            *paths,
            *(path for name in columns for path in FLAT_COLUMN_SOURCES[name]),
        ],
    )


def field(path: str) -> Column:
    """Return a field of the `profile` column by dotted path."""
    return F.col(f"profile.{path}")


def flat(name: str) -> Column:
    """Build the flat column `name` from the `profile` column."""
    parts = [field(path) for path in FLAT_COLUMN_SOURCES[name]]
    return (concat_with_spaces(*parts) if len(parts) > 1 else parts[0]).alias(name)


def is_complete(required_fields: Iterable[str] = REQUIRED_FIELDS) -> Column:
    """Check that the `profile` column has all required fields. Empty strings and empty objects count as present."""
    return F.expr(
        " and ".join(f"profile.{name} is not null" for name in required_fields)
    )


def get_accepted_deliveries(
    messages: DataFrame, *columns: str, **fields: str
) -> DataFrame:
    """Return the position, timestamp and flat `columns` of every delivery with a complete profile.

    `fields` maps additional output column names to dotted profile paths.
    """
    complete = parse_profile_fields(messages, columns, fields.values()).filter(
        is_complete()
    )
    extra_columns = (field(path).alias(name) for name, path in fields.items())
    return complete.select(
        *POSITION_COLUMNS, "msg_ts", *map(flat, columns), *extra_columns
    )


def get_accepted_messages(
    messages: DataFrame, *columns: str, **fields: str
) -> DataFrame:
    """Deduplicate the result of `get_accepted_deliveries`. Only the parsed columns are shuffled."""
    return get_accepted_deliveries(messages, *columns, **fields).distinct()


def get_latest_profiles(messages: DataFrame, *columns: str, **fields: str) -> DataFrame:
    """Return the latest row of `get_accepted_deliveries` for each email, always including the `email` column."""
    deliveries = get_accepted_deliveries(
        messages, *dict.fromkeys((*columns, "email")), **fields
    )
    return greatest_per_key(deliveries, ["email"], SEND_ORDER)


def validate_deliveries(
    messages: DataFrame, columns: Iterable[str] = FLAT_COLUMNS
) -> DataFrame:
    """Return every delivery with an `accepted` flag, its flat `columns` and any rejection details."""
    parsed = parse_profile_fields(messages, columns).withColumns(
        {
            "accepted": is_complete(),
            "value_bytes": F.octet_length("msg_value").cast("long"),
        }
    )
    rejection_details = {
        "reason": F.when(F.col("profile").isNotNull(), "incomplete")
        .when(F.col("value_bytes") > 0, "malformed")
        .otherwise("no_body"),
        "missing_fields": concat_matching_names(
            {name: field(name).isNull() for name in REQUIRED_FIELDS}
        ),
        "msg_value": F.col("msg_value"),
    }
    rejection_columns = (
        F.when(~F.col("accepted"), value).alias(name)
        for name, value in rejection_details.items()
    )
    return parsed.select(
        *POSITION_COLUMNS,
        "msg_ts",
        "accepted",
        "value_bytes",
        *map(flat, columns),
        *rejection_columns,
    )


def get_quarantine_records(validated: DataFrame) -> DataFrame:
    """Return the rejected deliveries in `validated` as quarantine records."""
    return validated.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS)


def unpivot_leaf_fields(
    profiles: DataFrame, paths: Iterable[str] = LEAF_PATHS
) -> DataFrame:
    """Unpivot `profile` into one (`field_path`, `value`) row per leaf field, casting values to strings."""
    paths = list(paths)
    values = profiles.select(
        F.posexplode(F.array(*(field(path).cast("string") for path in paths)))
    )
    return values.select(
        F.get(F.lit(paths), "pos").alias("field_path"), F.col("col").alias("value")
    )
