"""Schemas for the nested profile, the message envelope and the flat profile."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by the given nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Profile payload as sent by the profile service.
PROFILE = build_struct(
    gender=TEXT,
    name=build_struct(title=TEXT, first=TEXT, last=TEXT),
    location=build_struct(
        street=build_struct(number=INT, name=TEXT),
        city=TEXT,
        state=TEXT,
        country=TEXT,
        postcode=INT,
        coordinates=build_struct(latitude=TEXT, longitude=TEXT),
        timezone=build_struct(offset=TEXT, description=TEXT),
    ),
    email=TEXT,
    login=build_struct(
        uuid=TEXT,
        username=TEXT,
        password=TEXT,
        salt=TEXT,
        md5=TEXT,
        sha1=TEXT,
        sha256=TEXT,
    ),
    dob=build_struct(date=TEXT, age=INT),
    registered=build_struct(date=TEXT, age=INT),
    phone=TEXT,
    cell=TEXT,
    id=build_struct(name=TEXT, value=TEXT),
    picture=build_struct(large=TEXT, medium=TEXT, thumbnail=TEXT),
    nat=TEXT,
)

# The columns of the profile store.
FLAT_PROFILE = build_struct(
    gender=TEXT,
    full_name=TEXT,
    birthdate=TEXT,
    age=INT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    postcode=INT,
    timezone=TEXT,
    email=TEXT,
    nat=TEXT,
)

ENVELOPE = build_struct(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=TEXT,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_ts=TIMESTAMP,
    ts_type=INT,
)

# Leading columns shared by all message-level tables.
MESSAGE_METADATA = build_struct(msg_partition=LONG, msg_offset=LONG, msg_ts=TIMESTAMP)


def walk_schema(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and data type of each field, parents before children."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from walk_schema(field.dataType, f"{prefix}{field.name}.")


LEAF_PATHS = tuple(
    path for path, dtype in walk_schema(PROFILE) if not isinstance(dtype, StructType)
)
REQUIRED_FIELDS = tuple(sorted(name for name in PROFILE.names if name != "registered"))
CREDENTIAL_LEAF_PATHS = (
    "login.password",
    "login.salt",
    "login.md5",
    "login.sha1",
    "login.sha256",
)
DISCLOSABLE_LEAF_PATHS = tuple(
    path for path in LEAF_PATHS if path not in CREDENTIAL_LEAF_PATHS
)

FLAT_COLUMNS = tuple(FLAT_PROFILE.names)
VALUE_COLUMNS = tuple(name for name in FLAT_COLUMNS if name != "email")

# Partition and offset uniquely identify a message; rows that share both are duplicate deliveries.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
SEND_ORDER = ("msg_ts", *POSITION_COLUMNS)


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to the dotted `paths`. A struct listed without any children becomes an empty struct."""
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths.setdefault(name, []).extend([subpath] if subpath else [])
    if unknown_fields := subpaths.keys() - set(schema.names):
        raise SchemaMismatch(f"no such field: {', '.join(sorted(unknown_fields))}")
    fields = {field.name: field.dataType for field in schema if field.name in subpaths}
    return build_struct(
        **{
            name: (
                prune_schema(dtype, subpaths[name])
                if isinstance(dtype, StructType)
                else dtype
            )
            for name, dtype in fields.items()
        }
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, without casting.

    Raises `SchemaMismatch` if a column is missing or has the wrong data type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df if df.columns == schema.names else df.select(*schema.names)
