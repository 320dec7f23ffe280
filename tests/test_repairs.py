"""Tests for the store repair and archive purge jobs. All personal data and log lines are synthetic."""

from datetime import date

from rosterflow.plans.privacy.requests import erasure_deadlines
from rosterflow.plans.privacy.retention import archive_purge
from rosterflow.plans.quality.mix import missing_field_spikes
from rosterflow.plans.store.repairs import lost_write_repair, store_age_refresh
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sinks.tables import read_published
from tests.builders import (
    ABSENT,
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


def test_lost_write_repair_restores_batch_but_skips_newer_and_erased_profiles(
    spark, tmp_path, either_join
):
    emails = ["missing", "outdated", "newer", "erased", "in the next batch"]
    data_dir = write_tables(
        tmp_path / "data",
        profile_messages=[
            make_message(offset, make_profile(email=email))
            for offset, email in enumerate(emails)
        ],
        stored_profiles=[
            make_stored_profile("outdated", -1),
            make_stored_profile("newer", 50),
        ],
        subject_requests=[make_request(1, "erase", "Erased ")],
        batch_offsets=[make_batch_offset(7, 4), make_batch_offset(8, 5)],
        log_lines=log_file(
            "store.log", "2023-12-01 10:00:00,000 [ERROR] batch 7 failed: no answer"
        ),
    )
    for _ in range(2):
        assert collect_sorted(
            lost_write_repair(spark, data_dir, str(tmp_path)), "email"
        ) == [("missing",), ("outdated",)]
    repaired_df = ProfileStore(spark, str(tmp_path)).read()
    assert collect_sorted(repaired_df, "email", "nat") == [
        ("missing", "XA"),
        ("newer", None),
        ("outdated", "XA"),
    ]


def test_age_refresh_updates_only_rows_with_valid_birthdate(spark, tmp_path):
    birthdates = ["1990-06-17", "1990-02-30", "2031-01-01", None]
    rows = [
        make_stored_profile(str(i), birthdate=birthdate, age=20)
        for i, birthdate in enumerate(birthdates)
    ]
    refreshed_df = store_age_refresh(
        spark, write_tables(tmp_path, stored_profiles=rows), as_of=date(2030, 6, 17)
    )
    assert [age for _, age in collect_sorted(refreshed_df, "email", "age")] == [
        40,
        20,
        20,
        20,
    ]


def test_archive_purge_retains_unconsumed_messages_and_active_logs(
    spark, tmp_path, either_join
):
    old_line = "2023-12-01 23:59:59,999 - INFO - old"
    new_line = "2023-12-02 00:00:00,000 - INFO - new"
    data_dir = write_tables(
        tmp_path / "data",
        profile_messages=[
            make_message(0, "read"),
            make_message(1, "recent", DAY),
            make_message(2, "unread"),
            make_message(0, "new", 0, 1),
        ],
        batch_offsets=[
            make_batch_offset(0, 2),
            make_batch_offset(1, 3, is_committed=False),
        ],
        fetched_users=[
            {"fetch_id": 1, "fetched_at": at(DAY - 1)},
            {"fetch_id": 2, "fetched_at": at(DAY)},
        ],
        log_lines=[
            *log_file("closed", old_line, "call stack:"),
            *log_file("in use", old_line, new_line),
            *log_file("undated", "?"),
        ],
    )
    archive_purge(spark, data_dir, str(tmp_path))

    def read_retained_values(table_name: str, column: str) -> list:
        return [
            value
            for (value,) in collect_sorted(
                read_published(spark, f"{tmp_path}/{table_name}"), column
            )
        ]

    assert read_retained_values("profile_messages", "msg_value") == [
        b"new",
        b"recent",
        b"unread",
    ]
    assert read_retained_values("fetched_users", "fetch_id") == [2]
    assert read_retained_values("log_lines", "log_file") == [
        "in use",
        "in use",
        "undated",
    ]


def test_erasure_deadline_is_based_on_earliest_unfulfilled_request(spark, tmp_path):
    erasure_requests = [
        ("ana", -90 * DAY),
        ("ana", -DAY),
        ("ana", 20 * DAY),
        ("ben", -90 * DAY),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_profiles=[
            make_stored_profile("ana", -2 * DAY),
            make_stored_profile("ben", -2 * DAY),
        ],
        subject_requests=[
            make_request(request_id, "erase", *details)
            for request_id, details in enumerate(erasure_requests)
        ],
    )
    assert collect_sorted(erasure_deadlines(spark, data_dir)) == [
        ("ana", 1, at(-DAY), date(2023, 12, 30), -2)
    ]


def test_consistently_sparse_field_is_not_reported_as_spike(spark, tmp_path):
    def make_body(day: int, index: int) -> dict:
        return make_profile(
            cell=ABSENT if index < 6 else "555-0101",
            nat=None if day == 1 and index < 5 else "XA",
        )

    rows = [
        make_message(day * 10 + i, make_body(day, i), day * DAY)
        for day in range(3)
        for i in range(10)
    ]
    spikes_df = missing_field_spikes(
        spark, write_tables(tmp_path, profile_messages=rows)
    )
    assert collect_sorted(spikes_df) == [(date(2023, 12, 2), "nat", 10, 5, 0.5, 0.0)]
