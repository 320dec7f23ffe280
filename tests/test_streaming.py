"""Tests for streaming jobs under restarts, replays, late messages and sink failures."""

import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from rosterflow.config import Config, Schedule, build_replay_config
from rosterflow.operators import sequences
from rosterflow.sinks import collections
from rosterflow.sinks.collections import CollectionsSink
from rosterflow.sinks.tables import read_published
from rosterflow.sources.tables import table_path
from rosterflow.sources.topic import FolderTopic, KafkaTopic, replay
from rosterflow.streaming import repeats, runner
from rosterflow.streaming.aggregates import (
    aggregate_replay_recovery,
    aggregate_store_stream,
    crash_between_writes,
    keep_collections,
)
from rosterflow.streaming.audit import topic_audit
from rosterflow.streaming.changes import keep_changes, stream_profile_changes
from rosterflow.streaming.erasure import keep_erased_out, stream_erasure_filter
from rosterflow.streaming.health import (
    HealthMonitor,
    Limits,
    keep_health,
    live_stream_health,
)
from rosterflow.streaming.resume import stream_resume
from rosterflow.streaming.sessions import keep_sessions, stream_idle_sessions
from rosterflow.streaming.store import (
    keep_store,
    keep_user_totals,
    profile_store_stream,
    stream_current_user_totals,
    stream_new_users,
)
from rosterflow.streaming.windows import (
    keep_reject_alerts,
    stream_hourly_nationalities,
    stream_reject_alerts,
)
from tests.builders import (
    add_segment,
    at,
    make_message,
    make_profile,
    make_stored_profile,
    table,
)
from tests.compare import assert_matches_sql, run_reference_sql, collect_sorted
from tests.plans import record_plans, work_done


class LiveTopic:
    """A folder-backed topic that tests append to one micro-batch at a time."""

    def __init__(self, folder: Path, name: str = "profile_messages") -> None:
        folder.mkdir()
        self._folder = folder
        self.source = FolderTopic(str(folder), files_per_batch=1, table=name)

    def send(self, *rows: dict) -> None:
        add_segment(self._folder, list(rows), self.source.table)


class FailingMirror:
    """A stub sink that raises OSError when writing the given batch."""

    def __init__(self, batch_id: int) -> None:
        self._batch_id = batch_id

    def prepare(self, spark) -> None:
        pass

    def write(self, profiles, batch_id: int) -> None:
        if batch_id == self._batch_id:
            raise OSError("the database is down, and ana@example.com wasn't written")


@pytest.fixture
def topic(tmp_path) -> LiveTopic:
    return LiveTopic(tmp_path / "topic")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def live(topic, out) -> Config:
    return Config(topic.source, out, f"{out}/progress")


def list_batch_ids(out: str, stream_name: str, log_name: str = "commits") -> list[int]:
    return sorted(
        int(file.name)
        for file in Path(out, "progress", stream_name, log_name).glob("[0-9]*")
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_hourly_nationalities,
        stream_profile_changes,
        stream_current_user_totals,
        stream_idle_sessions,
        stream_erasure_filter,
    ],
)
def test_results_are_independent_of_batch_count_and_compaction(
    spark, awkward_data, out, monkeypatch, job
):
    monkeypatch.setattr("rosterflow.sinks.tables.COMPACTION_WIDTH", 2)
    monkeypatch.setattr("rosterflow.config.replay", partial(replay, batches=5))
    monkeypatch.setattr(
        "rosterflow.streaming.erasure.replay", partial(replay, batches=5)
    )
    assert_matches_sql(job(spark, awkward_data, out), awkward_data, job.__name__)
    assert list(Path(out).glob("progress/*/commits/4"))


@pytest.mark.parametrize(("crash_batch", "writes"), [(0, 2), (2, 1)])
def test_collections_recover_from_crash_between_writes(
    spark, small_data, out, crash_batch, writes
):
    config = build_replay_config(spark, small_data, out, "drill")
    crash_between_writes(spark, config, crash_batch, writes)
    batch_written = [
        not df.filter(df.batch_id == crash_batch).isEmpty()
        for df in CollectionsSink(spark, out).read()
    ]
    assert sum(batch_written) == writes and list_batch_ids(out, "collections") == list(
        range(crash_batch)
    )
    assert_matches_sql(
        keep_collections(spark, config), small_data, "aggregate_store_stream"
    )


@pytest.mark.parametrize("interval_seconds", [None, 0.5])
def test_stopped_stream_resumes_from_checkpoint(
    spark, topic, live, out, interval_seconds
):
    for offset in range(6):
        topic.send(make_message(offset, make_profile(email=f"user{offset}")))
    first_run_df = keep_store(
        spark, replace(live, schedule=Schedule(interval_seconds, stop_after=2))
    )
    assert 2 <= first_run_df.count() < 6
    assert keep_store(spark, live).count() == 6
    assert collect_sorted(read_published(spark, f"{out}/profiles"), "msg_offset") == [
        (offset,) for offset in range(6)
    ]


def test_message_redelivered_after_restart_is_counted_once(spark, topic, live):
    topic.send(make_message(1, make_profile()))
    keep_collections(spark, live)
    topic.send(
        make_message(1, make_profile()),
        make_message(2, make_profile(), seconds=-(10**9)),
    )
    assert collect_sorted(keep_collections(spark, live), "n") == [(2,)] * 3


@pytest.mark.parametrize(
    "few_bytes", [repeats.FEW_BITMAP_BYTES, 0], ids=["all bitmaps", "own span"]
)
def test_deduplicates_before_shuffle_and_stores_seen_offsets_in_blocks(
    spark, topic, live, monkeypatch, few_bytes
):
    monkeypatch.setattr(repeats, "FEW_BITMAP_BYTES", few_bytes)
    unique_messages = [
        make_message(2**60 + offset, None, 0, partition)
        for offset in range(640)
        for partition in (0, 1)
    ]
    topic.send(*[make_message(-1, None)] * 50_000, *unique_messages[::2])
    topic.send(make_message(-1, None), *unique_messages)
    counts = []
    deliveries_df = topic.source.stream(spark)
    with work_done(spark) as metrics:
        repeats.run_deduplicated_stream(
            deliveries_df,
            lambda batch_df, _: counts.append(batch_df.count()),
            live,
            "flood",
        )
    assert counts == [641, 640] and metrics["rows_shuffled"] < 1400
    assert repeats.seen_offsets(spark, live, "flood").read().count() == 21


def test_batch_reads_only_bitmaps_in_its_offset_range_when_state_is_large(
    spark, topic, live
):
    def run_stream() -> None:
        repeats.run_deduplicated_stream(
            topic.source.stream(spark),
            lambda batch_df, _: counts.append(batch_df.count()),
            live,
            "far",
        )

    counts = []
    sparse_offsets = Random(0).sample(range(2**60), 40_000)
    topic.send(*(make_message(offset, None, 0) for offset in sparse_offsets))
    run_stream()
    topic.send(make_message(2**61, None, 0))
    with work_done(spark) as metrics:
        run_stream()
    assert counts == [len(sparse_offsets), 1] and metrics["rows_read"] < 100


def test_kafka_source_does_not_track_seen_offsets(spark, topic, live, out):
    topic.send(make_message(1, None))
    kafka_config = replace(live, topic=KafkaTopic("broker.example:9092"))
    with work_done(spark) as metrics:
        repeats.run_deduplicated_stream(
            topic.source.stream(spark),
            lambda batch_df, _: batch_df.collect(),
            kafka_config,
            "broker",
        )
    assert (
        metrics["rows_shuffled"] <= 1
        and not Path(out, "progress", "broker", "seen_offsets").exists()
    )


def test_replay_recovery_raises_if_no_batch_crashes(spark, small_data):
    with pytest.raises(ValueError, match="no batch crashed"):
        aggregate_replay_recovery(spark, small_data, crash_batch=99)


def test_monitor_retains_batches_evicted_from_recent_progress(
    spark, topic, live, monkeypatch
):
    get_recent_progress = StreamingQuery.recentProgress.fget
    monkeypatch.setattr(
        StreamingQuery,
        "recentProgress",
        property(lambda query: get_recent_progress(query)[-1:]),
    )
    monkeypatch.setattr(runner, "_WATCH_SECONDS", 600)
    for offset in range(4):
        topic.send(make_message(offset, None))
    assert collect_sorted(keep_health(spark, live), "batch_id", "backlog_rows") == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_backlog_scans_each_file_once(spark, topic):
    topic.send(*(make_message(offset, None) for offset in range(100)))
    assert topic.source.backlog(spark)(None, 30) == 70
    topic.send(make_message(100, None))
    with work_done(spark) as metrics:
        assert topic.source.backlog(spark)(None, 30) == 71
    assert metrics["rows_read"] == 1


def test_reads_new_file_with_old_modification_time(spark, topic, live):
    topic.send(make_message(1, make_profile()))
    keep_store(spark, live)
    topic.send(make_message(2, make_profile(email="ben@example.com")))
    os.utime(max(Path(topic.source.path).iterdir()), (1, 1))
    assert keep_store(spark, live).count() == 2


def test_sink_error_terminates_main_stream_and_is_recorded(spark, small_data, out):
    config = build_replay_config(spark, small_data, out, "main")
    failing_config = replace(config, mirrors=(FailingMirror(1),))
    with pytest.raises(StreamingQueryException, match="the database is down"):
        HealthMonitor(spark, failing_config).run()
    assert list_batch_ids(out, "main") == [0]

    monitor = HealthMonitor(
        spark, config, Limits(batch_seconds=0, backlog_batches=0.5, reject_share=1)
    )
    outputs = monitor.run()
    assert_matches_sql(outputs.summary(), small_data, "profile_stream_main")
    assert collect_sorted(monitor.read(), "batch_id", "alerts") == [
        (0, ""),
        (1, "backlog,slow_batch"),
        (1, "sink_error"),
        (2, "slow_batch"),
    ]
    assert collect_sorted(monitor.read().dropna(subset="sink_error"), "sink_error") == [
        ("FailingMirror: OSError",)
    ]


def test_batch_is_recomputed_identically_after_cache_eviction(
    spark, awkward_data, out, monkeypatch
):
    @contextmanager
    def cache_then_evict(df, lazily=False):
        df.persist().count()
        yield df.unpersist(blocking=True)

    def run_sequentially(spark, *actions):
        return [action() for action in actions]

    monkeypatch.setattr(repeats, "cached", cache_then_evict)
    monkeypatch.setattr(collections, "run_together", run_sequentially)
    assert_matches_sql(
        aggregate_store_stream(spark, awkward_data, out),
        awkward_data,
        "aggregate_store_stream",
    )


def test_health_metrics_reconcile_with_topic_counts(spark, small_data):
    health_rows = live_stream_health(spark, small_data).orderBy("batch_id").collect()
    expected_counts = run_reference_sql(small_data, "sink_reconcile").select(
        "deliveries, messages, rejected"
    )
    [(remaining_deliveries, message_count, rejected_count)] = expected_counts.fetchall()
    assert sum(row.messages for row in health_rows) == message_count
    assert sum(row.rejected for row in health_rows) == rejected_count
    for row in health_rows:
        remaining_deliveries -= row.input_rows
        assert row.backlog_rows == remaining_deliveries
        assert row.rows_per_second > 0 and 0 < row.sink_ms <= row.duration_ms
    assert len(health_rows) == 3 and remaining_deliveries == 0


def test_stream_resume_saves_offsets_and_delivers_nothing_new_on_rerun(
    spark, awkward_data, out
):
    delivered = collect_sorted(stream_resume(spark, awkward_data, out))
    committed = list_batch_ids(out, "resume")
    assert (
        collect_sorted(stream_resume(spark, awkward_data, out)) == delivered
        and list_batch_ids(out, "resume") == committed
    )
    end_offsets = run_reference_sql(awkward_data, "consumer_lag").select(
        "msg_partition, greatest(committed_offset, topic_end_offset)"
    )
    assert collect_sorted(read_published(spark, f"{out}/positions")) == sorted(
        end_offsets.fetchall()
    )


def test_late_message_corrects_change_record_of_next_message(spark, topic, live):
    columns = ("msg_offset", "old_value", "new_value")
    topic.send(
        make_message(1, make_profile(nat="XA"), 0),
        make_message(2, make_profile(nat="XB"), 9000),
    )
    assert collect_sorted(keep_changes(spark, live), *columns) == [(2, "XA", "XB")]
    topic.send(make_message(3, make_profile(nat="XB"), 4000))
    assert collect_sorted(keep_changes(spark, live), *columns) == [(3, "XA", "XB")]


@pytest.mark.parametrize(
    ("per_block", "cut"),
    [(100, [False] * 3), (4, [False, False, True])],
    ids=["calm", "busy"],
)
def test_changes_match_whether_or_not_history_makes_email_a_hot_key(
    spark, topic, live, monkeypatch, per_block, cut
):
    monkeypatch.setattr(sequences, "NUMBERS_PER_BLOCK", per_block)
    plans = record_plans(spark, monkeypatch)
    messages = [
        make_message(offset, make_profile(dob__age=age), 40 * offset)
        for offset, age in enumerate([1, None, None, 2, 2])
    ]
    topic.send(
        messages[0],
        *messages[2:],
        *messages[2:],
        make_message(10, make_profile(email="")),
    )
    topic.send(make_message(11, None), make_message(12, make_profile(email=None)))
    topic.send(*messages[:2], make_message(13, make_profile(email="", nat="XB")))
    changes = collect_sorted(
        keep_changes(spark, live), "msg_offset", "old_value", "new_value"
    )
    assert sorted(changes) == [(1, "1", None), (3, None, "2"), (13, "XA", "XB")]
    assert [
        plan.count("Window [") > 1 for plan in plans if "previous_ts" in plan
    ] == cut


def test_late_message_merges_sessions_across_midnight(spark, topic, live):
    topic.send(make_message(1, "a", -15), make_message(2, None, 15))
    assert keep_sessions(spark, live).count() == 2
    topic.send(make_message(3, "bc", 0), make_message(4, "d", -15))
    assert collect_sorted(keep_sessions(spark, live)) == [(0, at(-15), at(15), 4, 4)]


def test_multi_day_sessions_match_single_pass_sessionization(spark, topic, live):
    rng, max_gap_seconds = Random(6), 5 * 3600
    event_times = list(
        accumulate(
            rng.choices(
                [0, 7200, max_gap_seconds, max_gap_seconds + 1],
                weights=[1, 8, 8, 1],
                k=300,
            )
        )
    )
    messages = rng.sample(
        [
            make_message(offset, None, seconds)
            for offset, seconds in enumerate(event_times)
        ],
        len(event_times),
    )
    for start in range(3):
        topic.send(*messages[start::3])

    expected_sessions = [[event_times[0]]]
    for previous_seconds, seconds in pairwise(event_times):
        if seconds - previous_seconds > max_gap_seconds:
            expected_sessions.append([])
        expected_sessions[-1].append(seconds)
    actual_df = keep_sessions(spark, live, timedelta(seconds=max_gap_seconds))
    assert collect_sorted(actual_df) == [
        (0, at(session[0]), at(session[-1]), len(session), 0)
        for session in expected_sessions
    ]
    assert max(session[-1] - session[0] for session in expected_sessions) > 3 * 86_400


def test_later_valid_messages_clear_reject_alerts(spark, topic, live):
    topic.send(*(make_message(offset, None) for offset in range(5)))
    assert keep_reject_alerts(spark, live).count() == 4
    topic.send(*(make_message(offset, make_profile()) for offset in range(5, 20)))
    assert keep_reject_alerts(spark, live).isEmpty()


def test_nationality_change_leaves_no_empty_group(spark, topic, live):
    store_df = table(
        spark,
        "stored_profiles",
        [make_stored_profile("ana@example.com", nat="XC", age=20)],
    )
    topic.send(make_message(1, make_profile(nat="XA")))
    topic.send(make_message(2, make_profile(nat="XB", dob__age=None)))
    assert collect_sorted(keep_user_totals(spark, live, store_df)) == [
        ("XB", 1, 0, None)
    ]


def test_user_totals_use_latest_record_despite_duplicate_and_late_messages(
    spark, topic, live
):
    stored_rows = [
        make_stored_profile("ana@example.com", 5, nat="XC", age=20),
        make_stored_profile("newer", 99, age=40),
        make_stored_profile(None, age=10),
    ]
    latest = make_message(2, make_profile(nat="XB", dob__age=None), 5)
    topic.send(
        latest,
        make_message(1, make_profile(), 5),
        latest,
        make_message(3, make_profile(email="newer")),
    )
    topic.send(make_message(4, None), make_message(5, make_profile(email=None)))
    topic.send(
        latest,
        make_message(6, make_profile(), 4),
        make_message(7, make_profile(email="")),
    )
    totals_df = keep_user_totals(
        spark, live, table(spark, "stored_profiles", stored_rows)
    )
    assert set(collect_sorted(totals_df)) == {
        (None, 2, 2, 25.0),
        ("XA", 1, 1, 33.0),
        ("XB", 1, 0, None),
    }


def test_erased_subject_is_stored_again_only_for_messages_after_erasure_request(
    spark, topic, live, tmp_path
):
    requests_topic = LiveTopic(tmp_path / "requests", "subject_requests")

    def run_and_collect_timestamps() -> list[tuple]:
        return collect_sorted(
            keep_erased_out(spark, live, requests_topic.source), "msg_ts"
        )

    topic.send(make_message(10, make_profile()))
    assert run_and_collect_timestamps() == [(at(10),)]
    requests_topic.send(
        {
            "request_id": 1,
            "email": " ANA@example.com",
            "kind": "erase",
            "requested_at": at(20),
        }
    )
    assert run_and_collect_timestamps() == []
    topic.send(make_message(10, make_profile()), make_message(20, make_profile()))
    assert run_and_collect_timestamps() == []
    topic.send(make_message(21, make_profile()))
    assert run_and_collect_timestamps() == [(at(21),)]


def test_multi_file_archive_is_streamed_without_copying(spark, tmp_path, out):
    for offset in range(6):
        add_segment(
            Path(table_path(tmp_path, "profile_messages")),
            [make_message(offset, make_profile(email=f"user{offset}"))],
        )
    assert profile_store_stream(spark, str(tmp_path), out).count() == 6
    assert (
        list_batch_ids(out, "profiles") == [0, 1, 2]
        and not Path(out, "slices").exists()
    )
