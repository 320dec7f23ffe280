"""Tests for message decoding, parsing, validation and flattening. The malformed bodies are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.text import email_domain
from rosterflow.functions.times import age_on
from rosterflow.operators.profiles import (
    get_accepted_messages,
    parse,
    get_quarantine_records,
    validate_deliveries,
)
from rosterflow.plans.ingest.producer import publish_profiles
from rosterflow.plans.ingest.quarantine import quarantine_repair
from rosterflow.plans.quality.addresses import postcode_recovery
from rosterflow.plans.quality.fields import schema_drift
from rosterflow.schemas import FLAT_COLUMNS, PROFILE, SchemaMismatch
from rosterflow.session import session_settings
from rosterflow.sinks.tables import read_published
from rosterflow.sources.tables import read_table
from tests.builders import (
    ABSENT,
    make_df,
    make_message,
    make_profile,
    table,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted

VALID_PROFILE_JSON = json.dumps(make_profile())


def deliveries(*bodies) -> list[dict]:
    return [make_message(offset, body) for offset, body in enumerate(bodies)]


def messages(spark, *bodies):
    return table(spark, "profile_messages", deliveries(*bodies))


def test_profile_is_flattened_into_twelve_columns(spark):
    assert collect_sorted(
        get_accepted_messages(messages(spark, VALID_PROFILE_JSON), *FLAT_COLUMNS),
        *FLAT_COLUMNS,
    ) == [
        (
            *(
                "female",
                "Ms Ana Velko",
                "1990-06-17T08:12:45.310Z",
                33,
                "7 Mill Lane",
                "Orin",
            ),
            *("Westmark", "Norland", 1234, "+1:00 Orin", "ana@example.com", "XA"),
        )
    ]


def test_body_that_is_not_a_single_valid_utf8_json_object_is_quarantined(spark):
    bodies = [
        *(
            VALID_PROFILE_JSON[:-1],
            VALID_PROFILE_JSON + " and more",
            VALID_PROFILE_JSON + "}",
            f"{VALID_PROFILE_JSON},{VALID_PROFILE_JSON}",
            VALID_PROFILE_JSON + "]",
            f"[{VALID_PROFILE_JSON}]",
        ),
        *(
            VALID_PROFILE_JSON.replace('"', "'"),
            VALID_PROFILE_JSON.replace("33", "NaN"),
            VALID_PROFILE_JSON.replace("1234", "01234"),
            json.dumps(VALID_PROFILE_JSON),
        ),
        *(
            VALID_PROFILE_JSON.replace("Ana", "A\nna"),
            VALID_PROFILE_JSON.encode().replace(b"Ana", b"An\xff"),
            "null",
            "5",
            " ",
        ),
    ]
    assert collect_sorted(
        get_quarantine_records(validate_deliveries(messages(spark, *bodies))), "reason"
    ) == [("malformed",)] * len(bodies)


def test_missing_or_mistyped_required_fields_are_reported(spark):
    bodies = [
        make_profile(nat=ABSENT, cell=None),
        make_profile(name="Ana"),
        make_profile(email=ABSENT, Email="ana@example.com"),
    ]
    assert collect_sorted(
        get_quarantine_records(validate_deliveries(messages(spark, *bodies))),
        "msg_offset",
        "reason",
        "missing_fields",
    ) == [
        (0, "incomplete", "cell,nat"),
        (1, "incomplete", "name"),
        (2, "incomplete", "email"),
    ]


def test_invalid_leaf_field_becomes_null_without_rejecting_message(spark):
    bodies = [
        make_profile(name={}, registered=ABSENT),
        make_profile(location__postcode="1234", dob__age=33.0),
        make_profile(name__last=None, location__postcode=2**31),
    ]
    columns = ("full_name", "age", "postcode")
    assert collect_sorted(
        get_accepted_messages(messages(spark, *bodies), *columns),
        "msg_offset",
        *columns,
    ) == [
        (0, None, 33, 1234),
        (1, "Ms Ana Velko", None, None),
        (2, None, 33, None),
    ]


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    bodies = [
        VALID_PROFILE_JSON[:-1] + ', "nat": "XB"}',
        '{"nat": 5, "nat": "XA", "phone": "1", "phone": 1, "\\u0063ell": "2"}',
    ]
    assert collect_sorted(
        get_accepted_messages(messages(spark, *bodies), "nat"), "nat"
    ) == [("XB",)]
    drift_df = schema_drift(
        spark, write_tables(tmp_path, profile_messages=deliveries(*bodies))
    )
    assert collect_sorted(drift_df, "field_path", "issue", "json_type", "messages") == [
        ("phone", "wrong_type", "number", 1)
    ]


def test_parse_raises_on_unknown_field(spark):
    with pytest.raises(SchemaMismatch, match="middle"):
        parse(messages(spark), ["name.middle"])


def test_parse_raises_when_partial_results_are_disabled(spark):
    with session_settings(
        spark, {"spark.sql.json.enablePartialResults": "false"}
    ), pytest.raises(RuntimeError):
        parse(messages(spark))


def test_numeric_postcodes_are_recovered_verbatim(spark, tmp_path):
    literals = ["1.50", "1E3", "-0.0", "123456789012345678901234567890123456789012"]
    data_dir = write_tables(
        tmp_path,
        profile_messages=deliveries(
            *(VALID_PROFILE_JSON.replace("1234", text) for text in literals)
        ),
    )
    assert collect_sorted(
        postcode_recovery(spark, data_dir), "msg_offset", "postcode_text"
    ) == list(enumerate(literals))


def test_repair_unwraps_one_level_and_keeps_unrecoverable_messages_quarantined(
    spark, tmp_path
):
    wrapped = [
        [make_profile()],
        {"results": [make_profile()]},
        json.dumps(VALID_PROFILE_JSON),
    ]
    unrecoverable = [
        [VALID_PROFILE_JSON],
        [[make_profile()]],
        {"results": [VALID_PROFILE_JSON]},
        f"[{VALID_PROFILE_JSON}] and more",
        b"\xff",
    ]
    rows = deliveries(*wrapped, *unrecoverable, make_profile(results=[make_profile()]))
    recovered_df = quarantine_repair(
        spark, write_tables(tmp_path / "data", profile_messages=rows), str(tmp_path)
    )
    assert collect_sorted(recovered_df, "msg_offset", "wrapper") == [
        (0, "array"),
        (1, "results"),
        (2, "string"),
    ]
    quarantine_df = read_published(spark, str(tmp_path / "quarantine"))
    assert collect_sorted(quarantine_df, "msg_offset", "msg_value") == [
        (row["msg_offset"], row["msg_value"]) for row in rows[3:-1]
    ]


def test_published_messages_round_trip_to_fetched_profiles(spark, data, tmp_path):
    publish_profiles(spark, data, str(tmp_path))
    published_df = publish_profiles(spark, data, str(tmp_path))
    assert_matches_sql(published_df.drop("msg_value"), data, "published_fields")
    parsed_df = published_df.select(
        "fetch_id", F.when(~F.col("is_null_body"), F.from_json("msg_value", PROFILE))
    )
    fetched_df = read_table(spark, data, "fetched_users").select("fetch_id", "profile")
    assert dict(parsed_df.collect()) == dict(fetched_df.collect())


def test_email_domain_returns_text_after_last_at_sign(spark):
    expected_domains = {"a@b@c": "c", "abc": "abc", "a@": "", "": ""}
    emails_df = make_df(spark, "email string", [(email,) for email in expected_domains])
    assert (
        dict(emails_df.select("email", email_domain("email")).collect())
        == expected_domains
    )


@pytest.mark.parametrize(
    ("born", "day", "age"),
    [
        ("1990-02-28", "2024-02-28", 34),
        ("1992-02-29", "2023-02-28", 30),
        ("1992-02-29", "2023-03-01", 31),
        ("1990-12-31", "2023-12-31", 33),
        ("2000-01-01", "1999-01-01", None),
    ],
)
def test_age_counts_completed_years(spark, born, day, age):
    assert (
        spark.range(1)
        .select(age_on(F.lit(born).cast("date"), date.fromisoformat(day)))
        .first()[0]
        == age
    )
