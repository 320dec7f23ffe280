"""Edge-case tests for jobs on small hand-written inputs. All people and passwords are fictional."""

import json
from datetime import date

import pytest

from rosterflow.catalog import JOBS
from tests.builders import (
    at,
    make_batch_offset,
    log_file,
    make_message,
    make_profile,
    make_request,
    make_stored_profile,
    write_tables,
)
from tests.compare import collect_sorted

DAY = 86_400
LOG_TIMESTAMP = "2023-12-01 10:00:00,123"
FIRST_DAY = date(2023, 12, 1)
SECOND_DAY = date(2023, 12, 2)
FOURTH_DAY = date(2023, 12, 4)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects sorted rows, optionally selecting columns."""
    return lambda job, *columns, **tables: collect_sorted(
        JOBS[job](spark, write_tables(tmp_path, **tables)), *columns
    )


def make_messages_with_duplicate(*bodies) -> list[dict]:
    """Build one message per body, one second apart, with a duplicate delivery of the first."""
    return [
        make_message(offset, body)
        for offset, body in [(0, bodies[0]), *enumerate(bodies)]
    ]


def test_body_with_unmatched_closing_brackets_is_rejected(run):
    valid_json = json.dumps(make_profile())
    suffixes = [
        ",null]}",
        ",{}] } junk",
        f',{valid_json}],"info":{{"page":1}}}}',
        f'],"pair":[{valid_json}',
        ',null],"x":[1',
    ]
    messages = make_messages_with_duplicate(
        valid_json,
        *(valid_json + suffix for suffix in suffixes),
        f"[{valid_json}],null]}}",
        json.dumps(valid_json + suffixes[0]),
    )
    assert run("profile_ingest", "msg_offset", profile_messages=messages) == [(0,)]
    assert (
        run("profile_quarantine", "reason", profile_messages=messages)
        == [("malformed",)] * 7
    )
    assert run(
        "topic_audit", "json_objects", "other_bodies", profile_messages=messages
    ) == [(1, 7)]
    assert run("quarantine_repair", profile_messages=messages) == []


def test_reverting_to_earlier_values_creates_new_version(run):
    messages = make_messages_with_duplicate(
        *(make_profile(nat=nat) for nat in ("XA", "XA", "XB", "XA"))
    )
    columns = ("version_no", "nat", "valid_from", "valid_to", "messages")
    assert run("profile_history", *columns, profile_messages=messages) == [
        (1, "XA", at(0), at(2), 2),
        (2, "XB", at(2), at(3), 1),
        (3, "XA", at(3), None, 1),
    ]


def test_email_collision_requires_two_non_blank_account_ids(run):
    same_email_profiles = [
        make_profile(login__uuid=uuid) for uuid in ("a", "b", " ", "b", "a")
    ]
    messages = make_messages_with_duplicate(
        *same_email_profiles,
        make_profile(email="own"),
        make_profile(email="own", login__uuid=None),
    )
    assert run("email_collisions", profile_messages=messages) == [
        ("ana@example.com", 2, 4, 2, "a", "a")
    ]


def test_old_email_is_superseded_unless_reused_by_another_account(run):
    email_assignments = [("old", "a"), ("taken", "a"), ("new", "a"), ("taken", "b")]
    messages = make_messages_with_duplicate(
        *(
            make_profile(email=email, login__uuid=uuid)
            for email, uuid in email_assignments
        )
    )
    assert run("superseded_emails", profile_messages=messages) == [
        ("old", "a", "new", at(0), at(2))
    ]


def test_resend_requires_gap_under_five_seconds(run):
    messages = [
        make_message(0, "x", 0),
        make_message(1, "x", 5),
        make_message(2, "x", 9.9999, partition=1),
        make_message(3, "x", 14),
    ]
    messages += [
        make_message(0, "x", 0),
        make_message(4, "", 0),
        make_message(5, "", 1),
    ]
    assert run("resent_messages", profile_messages=messages) == [
        (0, 3, 1, 2, 4000),
        (1, 2, 0, 1, 4999),
    ]


def test_fetch_counts_as_delivered_within_sixty_seconds_inclusive(run):
    profiles = [
        *(make_profile(login__uuid=uuid) for uuid in ("on time", "slow", "early", " ")),
        None,
    ]
    fetches = [
        {"fetch_id": fetch_id, "fetched_at": at(0), "profile": body}
        for fetch_id, body in enumerate(profiles)
    ]
    messages = [
        make_message(offset, profiles[offset], seconds)
        for offset, seconds in enumerate([60, 60.0005, -0.001])
    ]
    assert run(
        "fetch_delivery_check", fetched_users=fetches, profile_messages=messages
    ) == [
        (0, "delivered", 0, 0, 60_000),
        (1, "delayed", 0, 1, 60_000),
        (2, "lost", None, None, None),
        (3, "untraceable", None, None, None),
        (4, "failed", None, None, None),
    ]


def test_message_is_late_only_when_over_sixty_seconds_behind_its_partition(run):
    messages = [
        make_message(0, None, 100),
        make_message(1, None, 40),
        make_message(2, None, 39.9995),
    ]
    messages += [make_message(3, None, 0, partition=1)]
    assert run("late_messages", profile_messages=messages) == [
        (0, 2, at(39.9995), at(100), 60_000)
    ]


def test_offset_gaps_are_only_reported_between_messages_in_same_partition(run):
    messages = [make_message(offset, None) for offset in (5, 6, 6, 8, 20_000)] + [
        make_message(7, None, partition=1)
    ]
    assert run("offset_gaps", profile_messages=messages) == [
        (0, 7, 7, 1, at(6), at(8)),
        (0, 9, 19_999, 19_991, at(8), at(20_000)),
    ]


def test_batch_end_offset_is_exclusive(run):
    messages = make_messages_with_duplicate(
        make_profile(name__first=None, location__postcode="A1"),
        None,
        make_profile(dob__age=None),
        make_profile(),
    )
    batches = [
        make_batch_offset(0, 2),
        make_batch_offset(1, 2),
        make_batch_offset(2, 3),
        make_batch_offset(2, 9, is_committed=False, partition=1),
    ]
    assert run("batch_metrics", profile_messages=messages, batch_offsets=batches) == [
        (0, 2, 1, 1, 1, 0, 0, 1, 0, True),
        (1, 0, 0, 0, 0, 0, 0, 0, 0, True),
        (2, 1, 1, 0, 0, 1, 0, 0, 0, False),
    ]


def test_committed_batch_is_lost_if_all_write_attempts_failed(run):
    messages = make_messages_with_duplicate(
        *(make_profile(email=email) for email in ("again", "only", "again", "pending"))
    )
    batches = [
        make_batch_offset(0, 2),
        make_batch_offset(1, 3),
        make_batch_offset(2, 4, is_committed=False),
    ]
    error_lines = [
        f"{LOG_TIMESTAMP} [ERROR] batch {batch_id} failed: timeout"
        for batch_id in range(3)
    ]
    lines = log_file(
        "store.log", *error_lines, f"{LOG_TIMESTAMP} [INFO] batch 1 written"
    )
    assert run(
        "lost_batch_writes",
        profile_messages=messages,
        batch_offsets=batches,
        log_lines=lines,
    ) == [
        (0, 0, 0, "again", False),
        (0, 1, 0, "only", True),
    ]


def test_anonymous_release_generalizes_or_suppresses_groups_under_five(run):
    locations = (
        [("N", "Five")] * 5 + [("N", "Four")] * 4 + [("N", "One")] + [("S", "Few")] * 4
    )
    profiles = [
        make_stored_profile(
            str(i), gender="f", age=30 + i % 10, country=country, state="W", city=city
        )
        for i, (country, city) in enumerate(locations)
    ]
    assert run("anonymous_release", stored_profiles=profiles) == [
        (1, "f", 30, "N", "W", "Five", 5),
        (2, "f", 30, "N", "W", None, 5),
    ]


def test_only_latest_password_per_account_counts_as_shared(run):
    logins = [("a", "one"), ("a", "two"), ("b", "two"), ("c", "one"), ("c", " ")]
    messages = make_messages_with_duplicate(
        *(
            make_profile(
                email=account, nat=None, login__uuid=account, login__password=password
            )
            for account, password in logins
        )
    )
    assert run("credential_exposure", profile_messages=messages) == [
        ("a", "a", 2, 2, at(0), at(1), 1),
        ("b", "b", 1, 1, at(2), at(2), 1),
        ("c", "c", 1, 1, at(3), at(3), 0),
    ]


def test_erasure_leftovers_match_full_emails_in_logs_and_bodies_without_parsed_email(
    run,
):
    lines = log_file("a.log", "ANA@example.com, ana@example.com", "diana@example.com")
    messages = make_messages_with_duplicate(
        '{"email": "ana@example.com"', make_profile()
    )
    requests = [
        make_request(1, "erase", " Ana@example.com", -DAY),
        make_request(2, "access", "diana@example.com"),
    ]
    columns = ("dataset", "subject_email", "records", "mentions")
    tables = {
        "log_lines": lines * 2,
        "profile_messages": messages,
        "subject_requests": requests,
    }
    assert run("erasure_leftovers", *columns, **tables) == [
        ("log_lines", "ana@example.com", 1, 2),
        ("profile_messages", "ana@example.com", 1, 1),
    ]


def test_daily_snapshot_moves_user_to_new_nationality_on_change_date(run):
    messages = make_messages_with_duplicate(
        make_profile(), make_profile(email="ben", nat="XB", dob__age=20)
    )
    messages += [make_message(2, make_profile(nat="XB"), 3 * DAY)]
    assert run("daily_dashboard_snapshots", profile_messages=messages) == [
        (FIRST_DAY, "XA", 1, 33.0),
        (FIRST_DAY, "XB", 1, 20.0),
        (FOURTH_DAY, "XB", 2, 26.5),
    ]


def test_drift_baseline_uses_latest_attempt_of_each_batch(run):
    counts = [("XA", 99), ("XA", 3), ("XB", 1), ("XC", 5), ("XC", 0)]
    documents = [
        {
            "doc_id": doc_id,
            "batch_id": 0,
            "written_at": at(0),
            "nat": nat,
            "user_count": user_count,
        }
        for doc_id, (nat, user_count) in enumerate(counts)
    ]
    messages = [
        *make_messages_with_duplicate(make_profile(), make_profile(nat="XC")),
        make_message(2, make_profile(), DAY),
    ]
    assert run(
        "nationality_mix_drift", profile_messages=messages, nationality_docs=documents
    ) == [
        (FIRST_DAY, 2, 0.5, 1),
        (SECOND_DAY, 1, 0.25, 0),
    ]


def test_reidentification_risk_grows_with_additional_quasi_identifiers(run):
    messages = make_messages_with_duplicate(
        *(
            make_profile(email=f"{i}@example.com", dob__age=20 + i // 5)
            for i in range(6)
        )
    )
    assert run("reidentification_risk", profile_messages=messages) == [
        ("gender", 6, 0, 0, 1 / 6),
        ("gender,nat", 6, 0, 0, 1 / 6),
        ("gender,nat,age", 6, 1, 1, 2 / 6),
        ("gender,nat,age,email_domain", 6, 1, 1, 2 / 6),
    ]


def test_daily_flow_counts_each_stage_by_its_own_event_date(run):
    next_day_batch = make_batch_offset(1, 2) | {"planned_at": at(DAY)}
    tables = {
        "fetched_users": [{"fetch_id": 1, "fetched_at": at(DAY - 1)}],
        "profile_messages": make_messages_with_duplicate(None, make_profile()),
        "batch_offsets": [
            make_batch_offset(0, 1),
            make_batch_offset(0, 1, False, partition=1),
            next_day_batch,
        ],
        "log_lines": log_file(
            "a.log",
            f"{LOG_TIMESTAMP} - ERROR - down",
            f"{LOG_TIMESTAMP} - INFO - no ERROR",
        )
        * 2,
    }
    assert run("daily_flow", **tables) == [
        (FIRST_DAY, 1, 1, 2, 1, 1, 1, 1),
        (SECOND_DAY, 0, 0, 0, 0, 1, 0, 0),
    ]


def test_batch_timings_are_relative_to_end_of_previous_batch(run):
    later_timestamps = {"planned_at": at(4), "committed_at": at(6)}
    batches = [
        make_batch_offset(0, 100),
        make_batch_offset(1, 150) | later_timestamps,
        make_batch_offset(1, 900, partition=1) | later_timestamps,
    ]
    assert run("batch_timings", batch_offsets=batches) == [
        (0, at(0), at(1), 0, 1000, 0.0, None),
        (1, at(4), at(6), 50, 2000, 25.0, 3000),
    ]


def test_partition_load_is_relative_to_uniform_distribution(run):
    keys = [(0, b"b"), (0, b"a"), (0, None), (1, None)]
    messages = [
        make_message(offset, None, partition=partition) | {"msg_key": key}
        for offset, (partition, key) in enumerate(keys)
    ]
    assert run("partition_balance", profile_messages=messages * 2) == [
        (0, 3, 1, 2, "a", 1, 1.5),
        (1, 1, 1, 0, None, 0, 0.5),
    ]
