"""Deletion from existing output directories. All people and passwords are synthetic test data."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from rosterflow.config import Config, Schedule
from rosterflow.plans.privacy.derived import derived_table_purge
from rosterflow.plans.privacy.leftovers import leftover_erasure
from rosterflow.plans.privacy.requests import subject_erasure
from rosterflow.plans.privacy.retention import archive_purge, retention_purge
from rosterflow.plans.store.serving import OutOfSyncError, serving_table_sync
from rosterflow.sinks.connectors import ParquetServingTable
from rosterflow.sinks.tables import StaleFoldersError, publish_without, read_published
from rosterflow.sources.topic import FolderTopic
from rosterflow.streaming.changes import stream_profile_changes
from rosterflow.streaming.erasure import stream_erasure_filter
from rosterflow.streaming.main import (
    MainStreamSinks,
    main_stream_erasure,
    run_main_stream,
)
from rosterflow.streaming.store import stream_new_users
from tests.builders import (
    add_segment,
    at,
    make_batch_offset,
    log_file,
    make_message,
    make_profile,
    make_request,
    make_stored_profile,
    table,
    write_tables,
)
from tests.compare import assert_matches_sql, dump_parquet_text, collect_sorted

DAY = 86_400
LOG_PREFIX = "2023-12-01 10:00:00,123 [INFO]"
SOON = {"as_of": date(2023, 12, 2)}
MUCH_LATER = {"as_of": date(2030, 1, 1)}

# Marker strings unique to Ana: one for records keyed by her email, one for records that only mention it.
KEYED, UNKEYED = "Velko", "scrawl"


def write_subject_tables(data_dir: Path, *requests: dict) -> str:
    """Write input tables with every record type for Ana and a few records for Ben."""
    ana = make_profile()
    ben = make_profile(email="ben@example.com", name__last="Oske")
    return write_tables(
        data_dir,
        profile_messages=[
            make_message(1, ana),
            make_message(2, ben),
            make_message(3, b"\xff scrawl <Ana@example.com>"),
        ],
        fetched_users=[{"fetch_id": 1, "fetched_at": at(1), "profile": ana}],
        stored_profiles=[
            make_stored_profile(" ana@example.com", full_name="Ana Velko"),
            make_stored_profile("ben@example.com"),
        ],
        log_lines=log_file(
            "a.log",
            f"{LOG_PREFIX} got record: ana@example.com",
            UNKEYED,
            f"{LOG_PREFIX} done",
        ),
        batch_offsets=[make_batch_offset(0, 4)],
        subject_requests=[make_request(1, "access", "ben@example.com"), *requests],
    )


@pytest.mark.parametrize(
    ("job", "first", "second", "traces"),
    [
        (retention_purge, SOON, MUCH_LATER, {KEYED}),
        (archive_purge, SOON, MUCH_LATER, {KEYED, UNKEYED}),
        (derived_table_purge, SOON, SOON, {KEYED, UNKEYED}),
        (subject_erasure, {}, {}, {KEYED}),
        (leftover_erasure, {}, {}, {UNKEYED}),
        (stream_erasure_filter, {}, {}, {KEYED}),
        (main_stream_erasure, {}, {}, {KEYED, UNKEYED}),
    ],
)
@pytest.mark.parametrize("is_new_run", [False, True], ids=["same run", "later run"])
def test_deletion_removes_all_traces_or_reports_stale_folders(
    spark, tmp_path, start_new_run, job, first, second, traces, is_new_run
):
    def find_remaining_traces() -> set[str]:
        return {trace for trace in traces if trace in dump_parquet_text(out_dir)}

    out_dir = tmp_path / "out"
    job(spark, write_subject_tables(tmp_path / "data"), str(out_dir), **first)
    assert find_remaining_traces() == traces
    data_dir = write_subject_tables(
        tmp_path / "data", make_request(2, "erase", "ana@example.com")
    )
    if is_new_run:
        start_new_run()
        with pytest.raises(StaleFoldersError) as exc_info:
            job(spark, data_dir, str(out_dir), **second)
        for folder in exc_info.value.folders:
            assert Path(folder).is_relative_to(out_dir)
            shutil.rmtree(folder)
        assert not find_remaining_traces()
    job(spark, data_dir, str(out_dir), **second)
    assert not find_remaining_traces()


def test_reports_incomplete_write_from_previous_run_but_not_clean_folders(
    spark, tmp_path, start_new_run
):
    def publish_odd_numbers():
        start_new_run()
        return publish_without(
            spark.range(1, 2), str(tmp_path), lambda df: df.filter("id % 2 = 0")
        )

    publish_odd_numbers()
    assert collect_sorted(publish_odd_numbers()) == [(1,)]
    (tmp_path / "write_00000003" / "_temporary").mkdir(parents=True)
    (tmp_path / "write_00000003" / "_temporary" / "part-0").write_text("half a file")
    with pytest.raises(StaleFoldersError, match="write_00000003"):
        publish_odd_numbers()


def test_main_stream_erases_and_purges_while_running(spark, tmp_path):
    rejected = [
        make_message(2, make_profile(nat=None)),
        make_message(3, "cut off: ana@example.com Velko"),
        make_message(4, None),
    ]
    for rows in (
        [make_message(1, make_profile()), *rejected],
        [],
        [make_message(500, make_profile(name__last="Later"))],
    ):
        add_segment(tmp_path / "topic", rows)
    for rows in ([], [make_request(1, "erase", "ANA@example.com")]):
        add_segment(tmp_path / "requests", rows, "subject_requests")
    out_dir = tmp_path / "out"
    serving_table = ParquetServingTable(str(tmp_path / "served"))
    config = Config(
        FolderTopic(f"{tmp_path}/topic", 1),
        str(out_dir),
        f"{tmp_path}/progress",
        Schedule(stop_after=3, batches_per_purge=2),
        requests=FolderTopic(f"{tmp_path}/requests", 1, "subject_requests"),
        mirrors=(serving_table,),
    )
    sinks = run_main_stream(spark, config)
    assert "Velko" not in dump_parquet_text(out_dir) and collect_sorted(
        sinks.quarantine.read(), "msg_offset"
    ) == [(4,)]
    assert (
        collect_sorted(serving_table.read(spark), "full_name")
        == collect_sorted(sinks.store.read(), "full_name")
        == [("Ms Ana Later",)]
    )
    run_main_stream(spark, replace(config, schedule=Schedule()))
    assert "Velko" not in dump_parquet_text(tmp_path / "served")


def test_erasure_applies_in_same_batch_before_purge(spark, tmp_path):
    add_segment(
        tmp_path / "topic",
        [
            make_message(1, make_profile()),
            make_message(2, make_profile(nat=None)),
            make_message(3, None),
        ],
    )
    add_segment(
        tmp_path / "requests",
        [make_request(1, "erase", "ana@example.com")],
        "subject_requests",
    )
    requests_topic = FolderTopic(f"{tmp_path}/requests", table="subject_requests")
    config = Config(
        FolderTopic(f"{tmp_path}/topic"),
        f"{tmp_path}/out",
        f"{tmp_path}/progress",
        requests=requests_topic,
    )
    sinks = run_main_stream(spark, replace(config, schedule=Schedule(stop_after=1)))
    assert sinks.store.read().isEmpty() and collect_sorted(
        sinks.rejected(), "msg_offset"
    ) == [(3,)]


def test_serving_table_mirrors_store_with_late_duplicate_and_blank_emails(
    spark, tmp_path
):
    emails = ["newer", "tie", " ", "", "Gone", "back"]
    rows = [
        make_message(offset, make_profile(email=email), 50)
        for offset, email in enumerate(emails)
    ]
    add_segment(
        tmp_path / "topic",
        [
            *rows,
            *rows,
            make_message(8, None),
            make_message(9, make_profile(email=None)),
        ],
    )
    add_segment(
        tmp_path / "topic",
        [rows[1], make_message(10, make_profile(email="tie", nat="XB"), 49)],
    )
    cutoffs = [
        ("gone", 50),
        ("gone", 10),
        ("back", 49),
        ("idle", 0),
        (" ", 99),
        (None, 99),
    ]
    erasures = [
        make_request(request_id, "erase", *cutoff)
        for request_id, cutoff in enumerate(cutoffs)
    ]
    add_segment(tmp_path / "requests", erasures, "subject_requests")
    serving_table = ParquetServingTable(f"{tmp_path}/served")
    config = Config(
        FolderTopic(f"{tmp_path}/topic", 1),
        f"{tmp_path}/out",
        f"{tmp_path}/progress",
        requests=FolderTopic(f"{tmp_path}/requests", 1, "subject_requests"),
        mirrors=(serving_table,),
    )
    seed_rows = [
        make_stored_profile("newer", 51),
        make_stored_profile("tie", 50),
        make_stored_profile(" gone"),
        make_stored_profile("IDLE"),
        make_stored_profile("back"),
        make_stored_profile("  "),
    ]
    MainStreamSinks(spark, config).seed(table(spark, "stored_profiles", seed_rows))
    sinks = run_main_stream(spark, config)
    expected = {
        (" ", "XA"),
        ("  ", None),
        ("back", "XA"),
        ("newer", None),
        ("tie", "XA"),
    }
    assert set(collect_sorted(serving_table.read(spark), "email", "nat")) == expected
    assert set(collect_sorted(sinks.store.read(), "email", "nat")) == expected | {
        ("", "XA")
    }


def test_purge_of_stream_output_tables_is_idempotent(spark, small_data, tmp_path):
    stream_profile_changes(spark, small_data, str(tmp_path))
    stream_new_users(spark, small_data, str(tmp_path))
    for expect_deletes in (True, False):
        assert_matches_sql(
            derived_table_purge(spark, small_data, str(tmp_path)),
            small_data,
            "derived_table_purge",
        )
        counts = read_published(spark, f"{tmp_path}/derived_purge_counts").collect()
        assert [row.deleted > 0 for row in counts] == [expect_deletes] * 4
    assert "datetime(2023, 11," not in dump_parquet_text(tmp_path)


def test_erases_entire_log_entry_and_omits_pii_from_report(spark, tmp_path):
    data_dir = write_subject_tables(
        tmp_path / "data", make_request(2, "erase", "ana@example.com", -DAY)
    )
    assert collect_sorted(leftover_erasure(spark, data_dir, f"{tmp_path}/out")) == [
        ("log_lines", "a.log:1", 2, 1),
        ("profile_messages", "0:3", None, 1),
    ]
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/log_lines"), "line_no"
    ) == [(3,)]
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/profile_messages"), "msg_offset"
    ) == [(1,), (2,)]


@pytest.fixture
def drifted(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        stored_profiles=[
            make_stored_profile("old", -400 * DAY),
            make_stored_profile("Both", -400 * DAY),
            make_stored_profile("same"),
            make_stored_profile("moved"),
        ],
        profile_messages=[
            make_message(offset, make_profile(email=email))
            for offset, email in enumerate(["moved", "new", ""])
        ],
        subject_requests=[make_request(1, "erase", "both")],
    )


def test_serving_table_sync_is_idempotent(spark, drifted, tmp_path):
    out_dir = f"{tmp_path}/out"
    assert collect_sorted(
        serving_table_sync(spark, drifted, out_dir),
        "email",
        "nat",
        "sync_action",
        "delete_reason",
    ) == [
        ("Both", None, "delete", "erased"),
        ("moved", "XA", "update", None),
        ("new", "XA", "insert", None),
        ("old", None, "delete", "expired"),
    ]
    assert collect_sorted(
        read_published(spark, f"{out_dir}/keys_to_delete"), "email"
    ) == [("Both",), ("old",)]
    assert collect_sorted(read_published(spark, f"{out_dir}/sync_counts")) == [
        (1, 1, 2, 1)
    ]
    assert serving_table_sync(
        spark, drifted, out_dir
    ).isEmpty() and "Both" not in dump_parquet_text(Path(out_dir, "serving"))


def test_sync_fails_when_serving_table_ignores_deletes(spark, drifted, monkeypatch):
    original_write = ParquetServingTable._write
    monkeypatch.setattr(
        ParquetServingTable,
        "_write",
        lambda self, changes: original_write(self, changes.filter("not deleted")),
    )
    with pytest.raises(OutOfSyncError, match="2 rows"):
        serving_table_sync(spark, drifted)
