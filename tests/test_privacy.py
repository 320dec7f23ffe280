"""Tests for the output of the data protection jobs. All personal data and passwords are synthetic."""

import hashlib
import json
import re
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.personal_data import extract_pii_matches
from rosterflow.plans.privacy import requests
from rosterflow.plans.privacy.lake import lake_redaction, log_redaction
from rosterflow.plans.privacy.names import find_mentions, free_text_name_discovery
from rosterflow.plans.privacy.register import message_minimization, minimize
from rosterflow.plans.privacy.requests import (
    IncompleteErasureError,
    subject_access_export,
    subject_erasure,
)
from rosterflow.plans.privacy.retention import retention_classify, retention_purge
from rosterflow.plans.privacy.safeguards import SALT_CONFIG_KEY, pseudonymize_profiles
from rosterflow.session import session_settings
from rosterflow.sinks.tables import read_published
from rosterflow.sources.tables import read_table, table_path
from rosterflow.streaming.erasure import stream_erasure_filter
from tests.builders import (
    at,
    make_df,
    log_file,
    make_message,
    make_profile,
    make_request,
    make_stored_profile,
    table,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    dump_parquet_text,
    run_reference_sql,
    collect_sorted,
)

YEAR = 365 * 86_400


@pytest.fixture
def two_people(tmp_path) -> str:
    ana = make_profile()
    ben = make_profile(email="ben@example.com")
    return write_tables(
        tmp_path / "data",
        profile_messages=[
            make_message(1, ana),
            make_message(1, ana),
            make_message(2, ben),
            make_message(2, ben),
            make_message(3, b"\xff"),
        ],
        fetched_users=[
            {"fetch_id": 1, "fetched_at": at(100), "profile": ana},
            {"fetch_id": 2, "fetched_at": at(1)},
        ],
        stored_profiles=[
            make_stored_profile("Ana@example.com "),
            make_stored_profile("ben@example.com"),
        ],
        subject_requests=[
            make_request(1, "erase", "ANA@example.com"),
            make_request(2, "access", "ana@example.com"),
        ],
    )


def test_erasure_removes_all_subject_records_and_preserves_others(
    spark, two_people, tmp_path
):
    output_dir = tmp_path / "out"
    rerun_dir = tmp_path / "again"
    subject_erasure(spark, two_people, str(output_dir))
    retained_predicates = {
        "profile_messages": "msg_offset > 1",
        "fetched_users": "fetch_id = 2",
        "stored_profiles": "email > 'b'",
    }
    for table_name, predicate in retained_predicates.items():
        assert "ana@" not in dump_parquet_text(output_dir / table_name).lower()
        written_df = read_published(spark, str(output_dir / table_name))
        assert collect_sorted(written_df) == collect_sorted(
            read_table(spark, two_people, table_name).filter(predicate)
        )
        written_df.write.parquet(table_path(rerun_dir, table_name))
    Path(table_path(rerun_dir, "subject_requests")).symlink_to(
        table_path(two_people, "subject_requests")
    )
    assert collect_sorted(subject_erasure(spark, str(rerun_dir))) == [
        ("ana@example.com", 1, at(100), 0, 0, 0, 0)
    ]


def test_erasure_raises_if_output_still_contains_erased_records(
    spark, two_people, monkeypatch
):
    def noop_publish(retained_df, path, overdue):
        return read_table(spark, two_people, Path(path).name)

    monkeypatch.setattr(requests, "publish_without", noop_publish)
    with pytest.raises(IncompleteErasureError, match="3 erased records"):
        subject_erasure(spark, two_people)


def test_streaming_store_files_contain_no_erased_profiles(spark, tmp_path):
    access_requests = [
        make_request(request_id, "access", "ben@example.com") for request_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        profile_messages=[
            make_message(1, make_profile()),
            make_message(2, make_profile(email="ben@example.com")),
        ],
        subject_requests=[
            *access_requests,
            make_request(3, "erase", "ana@example.com"),
        ],
    )
    assert collect_sorted(
        stream_erasure_filter(spark, data_dir, str(tmp_path / "out")), "email"
    ) == [("ben@example.com",)]
    assert "ana@" not in dump_parquet_text(tmp_path / "out" / "profiles")
    assert "made-up-password" not in dump_parquet_text(tmp_path / "out")


def test_access_export_lists_every_record(spark, data, either_join):
    assert_matches_sql(
        subject_access_export(spark, data).drop("content"), data, "access_records"
    )


def test_access_export_includes_all_fields_except_credentials(
    spark, two_people, tmp_path
):
    subject_access_export(spark, two_people, str(tmp_path / "out"))
    records = [
        json.loads(line)
        for file in (tmp_path / "out").rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    contents = {record["dataset"]: json.loads(record["content"]) for record in records}
    expected_profile = make_profile(login={"uuid": "account-1", "username": "ana"})
    assert (
        len(records) == 3
        and contents["profile_messages"]
        == contents["fetched_users"]
        == expected_profile
    )
    assert contents["stored_profiles"]["email"] == "Ana@example.com "


def test_minimization_counts_match_reference_sql(spark, data):
    assert_matches_sql(
        message_minimization(spark, data).drop("minimized"), data, "minimized_counts"
    )


def test_minimized_message_contains_only_needed_fields(spark):
    messages_df = table(
        spark,
        "profile_messages",
        [make_message(1, make_profile(name__last='O"V\n😀', unknown="extra"))],
    )
    minimized = (
        minimize(messages_df, {"name.last", "location.street.number", "nat"})
        .first()
        .minimized
    )
    assert json.loads(minimized) == {
        "name": {"last": 'O"V\n😀'},
        "location": {"street": {"number": 7}},
        "nat": "XA",
    }
    assert minimize(messages_df, set()).first().minimized == "{}"


@pytest.fixture
def aging_store(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        stored_profiles=[
            make_stored_profile("gone@example.com", -2 * YEAR),
            make_stored_profile("ana@example.com", -2 * YEAR),
            make_stored_profile("recent", -YEAR / 2),
        ],
        profile_messages=[make_message(1, make_profile())],
    )


def test_purged_store_files_contain_no_expired_rows(spark, aging_store, tmp_path):
    output_dir = tmp_path / "out"
    assert collect_sorted(
        retention_purge(spark, aging_store, str(output_dir)), "email"
    ) == [("ana@example.com",), ("recent",)]
    assert "gone@" not in dump_parquet_text(output_dir)
    assert collect_sorted(
        read_published(spark, f"{output_dir}/purge_counts"),
        "kept",
        "deleted",
        "folders_left",
    ) == [(2, 1, 0)]
    retention_purge(spark, aging_store, str(output_dir))
    assert collect_sorted(
        read_published(spark, f"{output_dir}/purge_counts"), "kept", "deleted"
    ) == [(2, 0)]


def test_retention_classify_respects_as_of_and_retention_days(spark, aging_store):
    classified_df = retention_classify(
        spark, aging_store, as_of=date(2023, 12, 31), retention_days=30
    )
    assert collect_sorted(classified_df, "email", "idle_days", "deletion_order") == [
        ("ana@example.com", 30, None),
        ("gone@example.com", 760, 1),
        ("recent", 213, 2),
    ]


def test_pseudonymization_uses_configured_salt_and_leaks_no_identifiers(
    spark, two_people, tmp_path
):
    with session_settings(spark, {SALT_CONFIG_KEY: "pepper"}):
        hashes = collect_sorted(
            pseudonymize_profiles(spark, two_people, str(tmp_path / "out")),
            "msg_offset",
            "email_hash",
        )
    assert hashes[0] == (1, hashlib.sha256(b"ana@example.compepper").hexdigest())
    output_text = dump_parquet_text(tmp_path / "out")
    assert not [
        text
        for text in ("ana@", "Velko", "Mill", "1990", "555-", "made-up", "pepper")
        if text in output_text
    ]


def test_redaction_preserves_other_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        documents=[{"doc_id": 1, "text": "ask ana@example.com", "lang": "en"}],
        log_lines=log_file(
            "a.log",
            '2023-12-01 10:00:00,123 [INFO] from 192.0.2.1 got record: {"first":',
            '"Ana"}',
        ),
    )
    lake_redaction(spark, data_dir, str(tmp_path))
    log_redaction(spark, data_dir, str(tmp_path))
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/documents"), "text", "lang"
    ) == [("ask [email]", "en")]
    entries_df = read_published(spark, f"{tmp_path}/redacted_log_entries")
    assert collect_sorted(
        entries_df, "logged_at", "log_level", "component", "redacted"
    ) == [(at(36_000.123), "INFO", "store", "from [ipv4] got record: [record]")]
    assert "Ana" not in dump_parquet_text(tmp_path / "redacted_log_entries")


def test_optimized_pii_patterns_match_reference_patterns(spark):
    reference_patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "ipv4": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
        "number16": r"\b\d{16}\b",
    }
    rng = Random(8)
    fragments = [
        *"@@..  -_é٣\n😀",
        "ab",
        "x.yz",
        "7",
        "1.2.3",
        "12345678",
        "12345678",
        "+1 (555) 555-0100",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5000)]
    df = make_df(spark, "text string", [(text,) for text in texts])
    for pii_type, pattern in reference_patterns.items():
        expected = {text: re.findall(pattern, text, re.ASCII) for text in texts}
        assert (
            any(expected.values())
            and dict(
                df.select(
                    "text", extract_pii_matches(F.col("text"), pii_type)
                ).collect()
            )
            == expected
        )


def test_email_is_extracted_after_very_long_word(spark):
    text = F.concat(F.repeat(F.lit("x"), 2_000_000), F.lit(" ana@example.com"))
    assert spark.range(1).select(extract_pii_matches(text, "email")).first()[0] == [
        "ana@example.com"
    ]


def test_names_and_addresses_are_detected_in_text_html_and_logged_json(
    spark, tmp_path, either_join
):
    record = make_profile(
        name__first="Иван",
        name__last="Петров",
        location__street__name="Old Harbour Road",
    )
    data_dir = write_tables(
        tmp_path,
        stored_profiles=[
            make_stored_profile("a", full_name="Ms Ana Velko", street="7 Mill Lane"),
            make_stored_profile(
                "b", full_name="Dr Ana Velko", street="12 Old Harbour Road"
            ),
            make_stored_profile("c", full_name="Mr Jean-Luc O'Dorn", street=""),
            make_stored_profile("d", full_name="Mr Иван Петров"),
            make_stored_profile("e"),
        ],
        documents=[
            {
                "doc_id": 1,
                "text": "Filler. " * 5000
                + "Ask Ana Velko, of 7 Mill Lane in Orin. Or Ana\nVelko again.",
            },
            {
                "doc_id": 2,
                "text": "Ana went down Mill Lane with 7 Other People and Velko Ana.",
            },
            {"doc_id": 3, "text": None},
            {
                "doc_id": 4,
                "text": "Dr. Tova Renn met Ms Ana Velko and Sir Tam Oske at The Old Mill.",
            },
        ],
        pages=[{"page_id": 1, "html": "<p>Ana O'Dorn</p><p>99 mill lane</p>"}],
        conversations=[{"conv_id": 4, "turn": 2, "text": "I am JEAN-LUC O'DORN"}] * 2,
        log_lines=log_file("a.log", f"got record: {json.dumps(record)}"),
    )
    assert collect_sorted(free_text_name_discovery(spark, data_dir)) == [
        ("conversations", "4:2", "name", "JEAN-LUC O'DORN", 1, 1, "stored_profile"),
        ("documents", "1", "address", "7 Mill Lane", 1, 1, "stored_profile"),
        ("documents", "1", "name", "Ana Velko", 2, 2, "stored_profile"),
        ("documents", "4", "name", "Ana Velko", 1, 2, "stored_profile"),
        ("documents", "4", "name", "Tova Renn", 1, 0, "title"),
        ("log_lines", "a.log:1", "address", "7 Old Harbour Road", 1, 0, "known_parts"),
        ("log_lines", "a.log:1", "name", "Иван Петров", 1, 1, "stored_profile"),
        ("pages", "1", "address", "99 mill lane", 1, 0, "known_parts"),
        ("pages", "1", "name", "Ana O'Dorn", 1, 0, "known_parts"),
    ]


def test_stored_terms_of_any_length_and_format_are_matched_in_full(spark, sample_data):
    names = {
        "Jan van Dijk": "Mr Jan van Dijk",
        "Tova Renn": "Tova Renn",
        "ana velko": "Ms Ana Velko",
        "Oru": "Dr Oru",
    }
    names["Maria Lopez Garcia"] = "Maria Lopez Garcia"
    streets = [
        "7 Rue de la Place du Vieux Marche",
        "12 5th Avenue",
        "3 St. Mary Road",
        "8" + " Long" * 2000,
    ]
    streets += [
        street
        for (street,) in collect_sorted(
            read_table(spark, sample_data, "stored_profiles"), "street"
        )
        if street
    ]
    profiles = [
        make_stored_profile(name, full_name=name) for name in names.values()
    ] + [make_stored_profile(street, street=street) for street in streets]
    terms = sorted({*names, *streets})
    texts_df = make_df(
        spark,
        "dataset string, record_ref string, text string",
        [("notes", term, f"see {term}.") for term in terms],
    )
    mentions_df = find_mentions(texts_df, table(spark, "stored_profiles", profiles))
    assert collect_sorted(mentions_df, "record_ref", "evidence") == [
        (term, "stored_profile") for term in terms
    ]
    assert all(
        re.findall(r"\w+", row.mention) == re.findall(r"\w+", row.record_ref)
        for row in mentions_df.collect()
    )


def test_stored_names_are_detected_in_consumer_log_records(spark, sample_data):
    full_names = (
        read_table(spark, sample_data, "stored_profiles")
        .select("full_name")
        .dropna()
        .collect()
    )
    stored_names = {name.split(" ", 1)[1] for (name,) in full_names}
    entries = run_reference_sql(sample_data, "log_parse").filter("line_count = 1")
    logged_name_parts = entries.select(
        "log_file || ':' || line_no,"
        " TRY_CAST(split_part(message, 'got record: ', 2) AS JSON) ->> ['$.name.first', '$.name.last']"
    )
    logged_names = {
        (record_ref, " ".join(parts))
        for record_ref, parts in logged_name_parts.fetchall()
        if parts and all(part and part.isalpha() for part in parts)
    }
    expected = {
        (record_ref, name) for record_ref, name in logged_names if name in stored_names
    }
    actual = set(
        collect_sorted(
            free_text_name_discovery(spark, sample_data), "record_ref", "mention"
        )
    )
    assert len(expected) > 20 and expected <= actual
