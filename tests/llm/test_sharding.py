import zlib
from collections import defaultdict

import numpy as np
import pytest

from rosterflow.llm.jobs import document_shards
from rosterflow.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    with_shard,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    documents,
    make_df,
    read_table_rows,
    with_clashing_columns,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 16, 1000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500), [0, -1]
    )
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(int(key) % 2**64, shards) for key in keys
    ]


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63 - 1, 170_000)
    before = jump_hash(keys, 16)
    after = jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.bincount(after) == pytest.approx(10_000, rel=0.04)


def test_documents_have_correct_sizes_checksums_and_contiguous_slots(
    spark, sample_data
):
    actual = collect_by_key(document_shards(spark, sample_data))
    for doc in read_table_rows(sample_data, "documents"):
        row, content = actual[doc["doc_id"]], doc["text"].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 1,
            zlib.crc32(content),
            "key",
        )
        assert row.grown_shard in (row.shard, 16)
    assert {row.shard for row in actual.values()} == set(range(16))
    assert_contiguous_slots(actual.values())


def test_shards_and_slots_are_independent_of_partitioning(spark):
    keys_df = spark.range(300).toDF("doc_id")
    assert collect_by_key(
        assign_shards(keys_df.coalesce(1), "doc_id", 5)
    ) == collect_by_key(assign_shards(keys_df.repartition(7), "doc_id", 5))
    assert {
        row.new_shard for row in find_rows_to_reshard(keys_df, "doc_id", 5, 7).collect()
    } == {5, 6}


def test_null_and_duplicate_keys_share_shard_with_distinct_slots(spark):
    rows = (
        [(None, None, None, None)] * 3
        + [(7, "same", "en", "web")] * 4
        + [(7, "long " * 100_000, "en", "web")]
    )
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    sharded_df = assign_shards(docs_df, "doc_id", 4, ["text"])
    actual = sharded_df.collect()
    assert sharded_df.columns == docs_df.columns and {
        (row.row, row.place, row["a.b"]) for row in actual
    } == {("mine",) * 3}
    assert len(actual) == 8 and len({(row.doc_id, row.shard) for row in actual}) == 2
    assert_contiguous_slots(actual)


def test_empty_input_returns_no_rows_and_zero_shard_count_raises(spark):
    assert assign_shards(documents(spark, []), "doc_id", 16).collect() == []
    with pytest.raises(ValueError):
        with_shard(documents(spark, []), "doc_id", 0)
