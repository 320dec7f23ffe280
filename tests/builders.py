"""Builders for small test input tables. All people, addresses and passwords are synthetic."""

import copy
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2023, 12, 1)

# Sentinel value that removes a field from the profile.
ABSENT = object()

_BASE_PROFILE = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Ana", "last": "Velko"},
    "location": {
        "street": {"number": 7, "name": "Mill Lane"},
        "city": "Orin",
        "state": "Westmark",
        "country": "Norland",
        "postcode": 1234,
        "coordinates": {"latitude": "10.5", "longitude": "-20.25"},
        "timezone": {"offset": "+1:00", "description": "Orin"},
    },
    "email": "ana@example.com",
    "login": {
        "uuid": "account-1",
        "username": "ana",
        "password": "made-up-password",
        "salt": "made-up-salt",
        "md5": "made-up-md5",
        "sha1": "made-up-sha1",
        "sha256": "made-up-sha256",
    },
    "dob": {"date": "1990-06-17T08:12:45.310Z", "age": 33},
    "registered": {"date": "2015-01-02T03:04:05.678Z", "age": 8},
    "phone": "555-0100",
    "cell": "555-0101",
    "id": {"name": "NID", "value": None},
    "picture": {"large": "l.jpg", "medium": "m.jpg", "thumbnail": "t.jpg"},
    "nat": "XA",
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_profile(**changes) -> dict:
    """Build a complete profile. A keyword such as `dob__age` overrides the nested field at that path."""
    profile = copy.deepcopy(_BASE_PROFILE)
    for path, value in changes.items():
        *parent_keys, key = path.split("__")
        node = profile
        for parent_key in parent_keys:
            node = node[parent_key]
        if value is ABSENT:
            del node[key]
        else:
            node[key] = value
    return profile


def make_message(
    offset: int, body, seconds: float | None = None, partition: int = 0
) -> dict:
    """Build a message row. A bytes, str or None body is used as is; anything else is serialized to JSON."""
    if not isinstance(body, bytes | str | None):
        body = json.dumps(body)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "user_profiles",
        "msg_key": b"user",
        "msg_value": body.encode() if isinstance(body, str) else body,
        "msg_ts": at(offset if seconds is None else seconds),
        "ts_type": 0,
    }


def make_stored_profile(email: str, seconds: float = 0, **columns) -> dict:
    """Build a `stored_profiles` row. Unspecified columns are null."""
    return {"email": email, "written_at": at(seconds), **columns}


def make_request(request_id: int, kind: str, email: str, seconds: float = 100) -> dict:
    """Build a data subject request row."""
    return {
        "request_id": request_id,
        "email": email,
        "kind": kind,
        "requested_at": at(seconds),
    }


def make_batch_offset(
    batch_id: int, end_offset: int, is_committed: bool = True, partition: int = 0
) -> dict:
    """Build a row of the consumer's checkpointed offsets."""
    timestamps = {"planned_at": START, "committed_at": at(1) if is_committed else None}
    return {
        "batch_id": batch_id,
        "msg_partition": partition,
        "end_offset": end_offset,
        **timestamps,
    }


def log_file(name: str, *lines: str, component: str = "store") -> list[dict]:
    """Build the `log_lines` rows for one log file."""
    return [
        {
            "log_file": name,
            "line_no": line_no,
            "component": component,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `name`."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(struct, [dict(zip(struct.names, row)) for row in rows]), struct
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def add_segment(folder: Path, rows: list[dict], name: str = "profile_messages") -> None:
    """Append one Parquet file to a directory-backed topic."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[name], rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
