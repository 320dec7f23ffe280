"""Compare Spark's JSON parsing with Python's on synthetic, randomly corrupted message bodies."""

import json
from collections import Counter
from collections.abc import Iterator
from random import Random

import pytest
from pyspark.sql.types import DataType, StructType

from rosterflow.operators.profiles import get_accepted_messages, parse
from rosterflow.plans.quality.fields import schema_drift
from rosterflow.schemas import INT, PROFILE, REQUIRED_FIELDS, walk_schema
from rosterflow.sources.tables import read_messages
from tests.builders import ABSENT, make_message, make_profile, write_tables
from tests.compare import collect_sorted

VALUES = [
    None,
    ABSENT,
    "",
    "7",
    'a"\\',
    7,
    -(2**31),
    2**31,
    0.5,
    True,
    [],
    [{"nat": 1}, []],
    {},
    {"name": {"age": ""}},
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    rng = Random(5)
    paths = [path.replace(".", "__") for path, _ in walk_schema(PROFILE)]
    texts = [
        json.dumps(make_profile(**{path: value})) for path in paths for value in VALUES
    ]
    for text in rng.choices(texts, k=20_000):
        for _ in range(rng.choice([1, 1, 2, 3])):
            edit_pos = rng.choice(
                [i for i, char in enumerate(text) if not char.isalpha()]
            )
            text = (
                text[:edit_pos]
                + rng.choice(["", *'{}[]",:\\\n 0-x'])
                + text[edit_pos + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def damaged_data(bodies, tmp_path_factory) -> str:
    rows = [make_message(offset, body) for offset, body in enumerate(bodies)]
    return write_tables(tmp_path_factory.mktemp("damaged"), profile_messages=rows)


@pytest.fixture(scope="module")
def objects(bodies) -> dict[int, dict]:
    """Return the parsed bodies that are valid JSON objects, keyed by offset."""

    def try_parse_json(text: str):
        try:
            return json.loads(text)
        except ValueError:
            return None

    return {
        offset: value
        for offset, value in enumerate(map(try_parse_json, bodies))
        if isinstance(value, dict)
    }


def matches_type(value, data_type: DataType) -> bool:
    if data_type == INT:
        return type(value) is int and -(2**31) <= value < 2**31
    return isinstance(value, dict if isinstance(data_type, StructType) else str)


def coerce_to_schema(value, data_type: DataType):
    if isinstance(data_type, StructType) and matches_type(value, data_type):
        return {
            field.name: coerce_to_schema(value.get(field.name), field.dataType)
            for field in data_type
        }
    if value is None or matches_type(value, data_type):
        return value
    return (
        None
        if data_type == INT or isinstance(data_type, StructType)
        else json.dumps(value, separators=(",", ":"))
    )


def find_schema_violations(
    record: dict, schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, str, str]]:
    for key, value in record.items():
        json_type = JSON_TYPES.get(type(value), "null")
        if key not in schema.names:
            yield prefix + key, "unknown_key", json_type
        elif value is not None and not matches_type(value, schema[key].dataType):
            yield prefix + key, "wrong_type", json_type
        elif isinstance(value, dict):
            yield from find_schema_violations(
                value, schema[key].dataType, f"{prefix}{key}."
            )


def test_parses_only_valid_json_objects_and_matches_python_values(
    spark, damaged_data, bodies, objects
):
    rows = (
        parse(read_messages(spark, damaged_data))
        .select("msg_offset", "profile")
        .dropna()
        .collect()
    )
    parsed = {offset: profile.asDict(recursive=True) for offset, profile in rows}
    expected = {
        offset: coerce_to_schema(value, PROFILE) for offset, value in objects.items()
    }
    assert 0.1 < len(expected) / len(bodies) < 0.9
    assert not [
        body
        for offset, body in enumerate(bodies)
        if parsed.get(offset) != expected.get(offset)
    ]


def test_parsing_field_subset_accepts_same_messages(
    spark, damaged_data, bodies, objects
):
    actual = {
        offset
        for (offset,) in collect_sorted(
            get_accepted_messages(read_messages(spark, damaged_data), "age"),
            "msg_offset",
        )
    }
    profiles = (
        (offset, coerce_to_schema(value, PROFILE)) for offset, value in objects.items()
    )
    expected = {
        offset
        for offset, profile in profiles
        if None not in map(profile.get, REQUIRED_FIELDS)
    }
    assert not [bodies[offset] for offset in actual ^ expected]


def test_schema_drift_counts_all_violations(spark, damaged_data, objects):
    expected = Counter(
        violation
        for value in objects.values()
        for violation in set(find_schema_violations(value, PROFILE))
    )
    actual = schema_drift(spark, damaged_data).collect()
    assert {row[:3]: row.messages for row in actual} == expected
