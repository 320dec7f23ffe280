"""Tests for output tables under retries, failures and reruns."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.plans.dashboard.collections import (
    batch_aggregates_backfill,
    collection_compaction,
    dashboard_refresh,
)
from rosterflow.plans.ingest.load import Unbalanced, profile_ingest, sink_reconcile
from rosterflow.plans.store.checks import store_contract_check
from rosterflow.plans.store.repairs import (
    deduplicate_by_normalized_email,
    store_key_cleanup,
)
from rosterflow.plans.store.upsert import profile_store_merge
from rosterflow.schemas import FLAT_COLUMNS, LONG, SchemaMismatch, build_struct
from rosterflow.sinks import tables
from rosterflow.sinks.profile_store import STORED_COLUMNS, ProfileStore
from rosterflow.sinks.tables import (
    BatchTable,
    publish,
    read_published,
    find_stale_folders,
)
from rosterflow.sources.tables import read_table, table_path
from tests.builders import make_message, make_profile, make_stored_profile, table
from tests.compare import assert_matches_sql, collect_sorted
from tests.plans import work_done

ID_SCHEMA = build_struct(id=LONG)


def read_ids(batch_table: BatchTable, before: int | None = None) -> list[int]:
    return sorted(row.id for row in batch_table.read(before).collect())


def make_accepted_deliveries(spark, *rows: dict):
    return get_accepted_deliveries(
        table(spark, "profile_messages", list(rows)), *FLAT_COLUMNS
    )


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    first_run = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    assert read_ids(first_run) == []
    first_run.append(spark.range(0, 2), 0)
    first_run.append(spark.range(2, 4), 1)
    second_run = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    second_run.append(spark.range(2, 5), 1)
    assert read_ids(second_run) == [0, 1, 2, 3, 4]
    assert read_ids(second_run, before=1) == [0, 1]


def test_non_streaming_appends_are_preserved_across_batches_and_replays(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    batch_table.replace(spark.range(1))
    for row_id, batch_id in ((1, 0), (2, None), (3, None), (1, 0), (4, 1)):
        batch_table.append(spark.range(row_id, row_id + 1), batch_id)
    assert read_ids(batch_table) == [0, 1, 2, 3, 4]
    batch_table.replace(spark.range(9, 10))
    assert read_ids(batch_table) == [9]


def test_stream_with_different_checkpoint_cannot_overwrite_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    batch_table.append(spark.range(1), 3)
    with pytest.raises(RuntimeError, match="another progress folder"):
        batch_table.append(spark.range(1), 0)


def test_compaction_preserves_rows_and_reduces_folder_count_with_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_WIDTH", 3)
    batch_table = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    batch_table.replace(spark.range(-1, 0))
    for batch_id in sorted([*range(11), 3, 9]):
        batch_table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert read_ids(batch_table) == list(range(-1, 11))
    assert read_ids(batch_table, before=10) == list(range(-1, 10))
    assert len(batch_table.folders()) == 4


def test_discard_replaced_only_removes_folders_from_current_run(
    spark, tmp_path, start_new_run
):
    (tmp_path / "notes").mkdir()
    previous_run = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    previous_run.replace(spark.range(1))
    previous_folders = previous_run.folders()

    start_new_run()
    current_run = BatchTable(spark, str(tmp_path), ID_SCHEMA)
    current_run.replace(spark.range(2))
    current_run.replace(spark.range(3))
    current_run.discard_replaced()
    assert set(tmp_path.iterdir()) == {
        tmp_path / "notes",
        *map(Path, previous_folders + current_run.folders()),
    }
    assert current_run.replaced_folders() == previous_folders


def test_stale_folders_include_replaced_and_failed_but_not_in_progress_writes(
    spark, tmp_path
):
    for name in ("plain", "group/nested"):
        (tmp_path / name / "write_00000001_batches_-1_to_-1").mkdir(parents=True)
        for _ in range(2):
            publish(spark.range(1), str(tmp_path / name))
        (tmp_path / name / "write_00000004_batches_0_to_0").mkdir()
    stale = [
        (Path(folder).parent.name, Path(folder).name[:14])
        for folder in find_stale_folders(spark, str(tmp_path))
    ]
    assert stale == [
        (name, f"write_0000000{serial}")
        for name in ("nested", "plain")
        for serial in (1, 2)
    ]
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "missing"))


def test_upsert_keeps_entire_latest_row_regardless_of_arrival_order(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.seed(
        table(
            spark,
            "stored_profiles",
            [
                make_stored_profile("tie", 50, age=1),
                make_stored_profile("newer", 51, age=1),
            ],
        )
    )
    updates = [
        make_message(offset, make_profile(email=email, dob__age=None), 50)
        for offset, email in enumerate(["tie", "newer"])
    ]
    store.upsert(make_accepted_deliveries(spark, *updates))
    store.upsert(
        make_accepted_deliveries(
            spark, make_message(9, make_profile(email="tie", dob__age=2), 49)
        )
    )
    assert collect_sorted(store.read(), "email", "age") == [("newer", 1), ("tie", None)]


def test_large_store_read_does_not_shuffle_unchanged_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_BASE_BYTES", 0)
    store = ProfileStore(spark, str(tmp_path))
    store.seed(
        table(
            spark,
            "stored_profiles",
            [make_stored_profile(f"user{i}", 5, age=1) for i in range(20_000)],
        )
    )
    store.upsert(
        make_accepted_deliveries(
            spark,
            *(
                make_message(offset, make_profile(email=f"user{offset}"))
                for offset in (4, 6, 20_000)
            ),
        )
    )
    with work_done(spark) as metrics:
        ages = dict(store.read().select("email", "age").collect())
    assert len(ages) == 20_001 and [
        email for email in sorted(ages) if ages[email] > 1
    ] == ["user20000", "user6"]
    assert metrics["rows_shuffled"] < 100


def test_non_streaming_upserts_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_WIDTH", 2)
    store = ProfileStore(spark, str(tmp_path))
    for offset in range(5):
        store.upsert(
            make_accepted_deliveries(
                spark, make_message(offset, make_profile(email=f"user{offset % 2}"))
            )
        )
    assert (
        collect_sorted(store.read(), "msg_offset") == [(3,), (4,)]
        and len(store.table.folders()) == 2
    )


def test_failed_upsert_leaves_store_unchanged(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.upsert(make_accepted_deliveries(spark, make_message(0, make_profile())))
    update_df = make_accepted_deliveries(spark, make_message(1, make_profile(nat="XB")))
    with pytest.raises(PySparkException):
        store.upsert(
            update_df.withColumn("city", F.raise_error(F.col("nat")).cast("string"))
        )
    assert collect_sorted(store.read(), "nat") == [("XA",)]
    store.upsert(update_df)
    assert collect_sorted(store.read(), "nat") == [("XB",)]


def test_upsert_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = (
        make_accepted_deliveries(spark, make_message(0, make_profile()))
        .drop("city")
        .withColumn("age", F.col("age").cast("long"))
    )
    with pytest.raises(
        SchemaMismatch,
        match="age must be int but is bigint; city must be string but is missing",
    ):
        ProfileStore(spark, str(tmp_path)).upsert(invalid_df)


def test_store_contract_check_fails_on_missing_column(spark, small_data, tmp_path):
    Path(table_path(tmp_path, "profile_messages")).symlink_to(
        table_path(small_data, "profile_messages")
    )
    incomplete_df = read_table(spark, small_data, "stored_profiles").drop("state")
    incomplete_df.write.parquet(table_path(tmp_path, "stored_profiles"))
    with pytest.raises(SchemaMismatch, match="state"):
        store_contract_check(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        profile_ingest,
        profile_store_merge,
        batch_aggregates_backfill,
        dashboard_refresh,
        sink_reconcile,
    ],
)
def test_rerun_into_same_folder_is_idempotent(spark, small_data, tmp_path, job):
    job(spark, small_data, str(tmp_path))
    assert_matches_sql(job(spark, small_data, str(tmp_path)), small_data, job.__name__)


def test_reconciliation_fails_when_sink_drops_rows(spark, small_data, monkeypatch):
    original_upsert = ProfileStore.upsert
    monkeypatch.setattr(
        ProfileStore,
        "upsert",
        lambda store, profiles: original_upsert(store, profiles.filter("nat != 'XA'")),
    )
    with pytest.raises(Unbalanced):
        sink_reconcile(spark, small_data)


def test_collection_compaction_preserves_dashboard_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    collection_compaction(spark, awkward_data, str(tmp_path))
    compacted_dir = str(tmp_path / "data")
    for name in ("age_docs", "nationality_docs", "domain_docs"):
        read_published(spark, str(tmp_path / name)).write.parquet(
            table_path(compacted_dir, name)
        )
    assert_matches_sql(
        dashboard_refresh(spark, compacted_dir), awkward_data, "dashboard_refresh"
    )
    assert collection_compaction(spark, compacted_dir).filter("removed > 0").isEmpty()


def test_store_key_cleanup_leaves_no_duplicates(spark, awkward_data):
    cleaned_df = store_key_cleanup(spark, awkward_data)
    assert not cleaned_df.filter("merged_rows > 1").isEmpty()
    assert (
        deduplicate_by_normalized_email(cleaned_df.select(*STORED_COLUMNS))
        .filter("merged_rows > 1")
        .isEmpty()
    )
