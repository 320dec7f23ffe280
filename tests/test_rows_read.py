"""Tests that use task metrics to check how many rows jobs and micro-batches read as tables grow."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterflow.config import Config
from rosterflow.plans.monitoring.progress import consumer_lag
from rosterflow.plans.privacy.retention import retention_purge
from rosterflow.sinks import tables
from rosterflow.sinks.connectors import ParquetServingTable
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sources.tables import read_table, table_path
from rosterflow.sources.topic import FolderTopic
from rosterflow.streaming import runner
from rosterflow.streaming.changes import keep_changes
from rosterflow.streaming.erasure import keep_erased_out
from rosterflow.streaming.main import run_main_stream
from rosterflow.streaming.resume import stream_resume
from rosterflow.streaming.store import keep_new_users, keep_user_totals
from tests.builders import (
    add_segment,
    make_batch_offset,
    make_message,
    make_profile,
    make_request,
    make_stored_profile,
    table,
    write_tables,
)
from tests.compare import collect_sorted
from tests.plans import work_done

FILES, ROWS_PER_FILE, PENDING = 10, 1000, 5
YEAR = 365 * 86_400


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    """Build an archive with many files of old, committed messages and one small file of recent, pending ones."""
    archive_dir = tmp_path_factory.mktemp("archive")
    committed_offset = FILES * ROWS_PER_FILE
    source_dir = write_tables(
        archive_dir / "plain", batch_offsets=[make_batch_offset(0, committed_offset)]
    )
    for table_name in ("batch_offsets", "stored_profiles"):
        Path(table_path(archive_dir, table_name)).symlink_to(
            table_path(source_dir, table_name)
        )
    topic_dir = Path(table_path(archive_dir, "profile_messages"))
    for start_offset in range(0, committed_offset, ROWS_PER_FILE):
        add_segment(
            topic_dir,
            [
                make_message(start_offset + i, "old", -2 * YEAR)
                for i in range(ROWS_PER_FILE)
            ],
        )
    add_segment(
        topic_dir,
        [make_message(committed_offset + i, make_profile()) for i in range(PENDING)],
    )
    return str(archive_dir)


@pytest.fixture
def batch_work(spark, monkeypatch) -> list[Counter]:
    """Return a list that collects the `work_done` task metrics of each micro-batch."""
    original_write = runner._BatchCounter.write
    batch_metrics = []

    def write_with_metrics(counter, batch_df, batch_id):
        with work_done(spark) as metrics:
            original_write(counter, batch_df, batch_id)
        batch_metrics.append(metrics)

    monkeypatch.setattr(runner._BatchCounter, "write", write_with_metrics)
    return batch_metrics


def test_stream_resume_skips_committed_files(spark, archive):
    with work_done(spark) as metrics:
        assert len(stream_resume(spark, archive).collect()) == PENDING
    assert metrics["rows_read"] < ROWS_PER_FILE


@pytest.mark.parametrize("job", [consumer_lag, retention_purge])
def test_job_scans_offsets_once_and_reads_only_needed_bodies(spark, archive, job):
    with work_done(spark) as metrics:
        job(spark, archive).collect()
    assert 0 < metrics["rows_read"] - FILES * ROWS_PER_FILE < ROWS_PER_FILE


@pytest.mark.parametrize(
    "keep", [keep_changes, keep_new_users, keep_user_totals, keep_erased_out]
)
def test_small_batch_reads_stay_bounded_when_tables_grow_tenfold(
    spark, tmp_path, monkeypatch, keep
):
    monkeypatch.setattr(tables, "ROWS_PER_INDEXED_PAGE", 100)
    original_write = runner._BatchCounter.write
    rows_read = []

    def write_with_metrics(counter, batch_df, batch_id):
        with work_done(spark) as metrics:
            original_write(counter, batch_df, batch_id)
        rows_read.append(metrics["rows_read"])

    monkeypatch.setattr(runner._BatchCounter, "write", write_with_metrics)
    for num_users in (1000, 10_000):
        run_dir, emails = tmp_path / str(num_users), [
            f"user{i}@example.com" for i in range(num_users)
        ]
        add_segment(
            run_dir / "topic",
            [
                make_message(offset, make_profile(email=email))
                for offset, email in enumerate(emails)
            ],
        )
        add_segment(
            run_dir / "topic",
            [
                make_message(num_users + i, make_profile(email=emails[i], nat="XB"))
                for i in range(3)
            ],
        )
        for i in (1, 2):
            add_segment(
                run_dir / "requests",
                [make_request(i, "erase", emails[i])],
                "subject_requests",
            )
        extra_args = {
            keep_changes: [],
            keep_erased_out: [
                FolderTopic(f"{run_dir}/requests", 1, "subject_requests")
            ],
        }.get(
            keep,
            [
                table(
                    spark,
                    "stored_profiles",
                    [make_stored_profile(email) for email in emails[1:]],
                )
            ],
        )
        config = Config(
            FolderTopic(f"{run_dir}/topic", 1), f"{run_dir}/out", f"{run_dir}/progress"
        )
        assert collect_sorted(keep(spark, config, *extra_args).limit(1))
    _, small_table_reads, _, large_table_reads = rows_read
    assert large_table_reads < 1.5 * small_table_reads and large_table_reads < 2000


def test_indexed_store_is_evenly_range_partitioned_in_one_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_RANGE_BYTES", 1000, raising=False)
    data_dir = write_tables(
        tmp_path / "data",
        stored_profiles=[make_stored_profile(f"user{i}") for i in range(4000)],
    )
    with work_done(spark) as metrics:
        ProfileStore(spark, f"{tmp_path}/out", indexed=True).seed(
            read_table(spark, data_dir, "stored_profiles")
        )
    assert metrics["rows_read"] == 4000
    hashes_per_file = [
        pq.read_table(file)["key_hash"].to_pylist()
        for file in sorted(tmp_path.glob("out/profiles/*/part-*"))
    ]
    hashes = [key_hash for file_hashes in hashes_per_file for key_hash in file_hashes]
    assert (
        hashes == sorted(hashes)
        and len(hashes_per_file) > 1
        and max(map(len, hashes_per_file)) < 1.25 * 4000 / len(hashes_per_file)
    )


def test_batch_is_written_to_serving_table_without_rereading_store(
    spark, tmp_path, batch_work
):
    add_segment(
        tmp_path / "topic",
        [make_message(i, make_profile(email=f"user{i}")) for i in range(1000)],
    )
    serving_table = ParquetServingTable(f"{tmp_path}/served")
    config = Config(
        FolderTopic(f"{tmp_path}/topic"),
        f"{tmp_path}/out",
        f"{tmp_path}/progress",
        mirrors=(serving_table,),
    )
    run_main_stream(spark, config)
    assert (
        serving_table.read(spark).count() == 1000 and batch_work[0]["rows_read"] < 1500
    )


def test_change_feed_sorts_unskewed_batch_once(spark, tmp_path, batch_work):
    add_segment(
        tmp_path / "topic",
        [make_message(i, make_profile(email=f"user{i}")) for i in range(1000)],
    )
    assert keep_changes(
        spark,
        Config(FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/out", f"{tmp_path}/p"),
    ).isEmpty()
    # Expect one shuffle each for deduplication, the latest message per email, the key count and the sort.
    assert batch_work[0]["rows_shuffled"] < 4500


def test_user_totals_scan_large_store_once_per_batch(
    spark, tmp_path, monkeypatch, batch_work
):
    monkeypatch.setattr(tables, "LARGE_BASE_BYTES", 0)
    emails = [f"user{i}" for i in range(5000)]
    for start_offset, nat in ((0, "XA"), (300, "XB")):
        add_segment(
            tmp_path / "topic",
            [
                make_message(start_offset + i, make_profile(email=emails[i], nat=nat))
                for i in range(300)
            ],
        )
    config = Config(
        FolderTopic(f"{tmp_path}/topic", 1), f"{tmp_path}/out", f"{tmp_path}/progress"
    )
    totals_df = keep_user_totals(
        spark,
        config,
        table(
            spark, "stored_profiles", [make_stored_profile(email) for email in emails]
        ),
    )
    assert dict(collect_sorted(totals_df, "nat", "users")) == {None: 4700, "XB": 300}
    assert batch_work[1]["rows_read"] < 6000
