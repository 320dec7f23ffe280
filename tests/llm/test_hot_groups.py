"""Data skew tests: how a very large group is distributed across tasks when broadcast joins are disabled."""

import re

from rosterflow.llm import near_duplicates
from rosterflow.llm.near_duplicates import TaskLimits, find_near_duplicate_groups
from rosterflow.llm.workers import map_batches
from rosterflow.session import session_settings
from tests.llm.corpus import documents, physical_plan, generate_text


def test_large_cluster_is_hash_partitioned_by_tile(spark, monkeypatch):
    last_shuffles = []

    def spy_map_batches(df, function, schema):
        if function.func is near_duplicates._link_tile_documents:
            last_shuffles.append(re.search("hashpartitioning.*", physical_plan(df))[0])
        return map_batches(df, function, schema)

    monkeypatch.setattr(near_duplicates, "map_batches", spy_map_batches)
    docs_df = documents(spark, [f"{generate_text(1, 200)} {i}" for i in range(6)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = find_near_duplicate_groups(
            docs_df, limits=TaskLimits(block_shingles=1024)
        )
    assert [row.component_id for row in groups_df.collect()] == [0] * 6
    assert len(last_shuffles) == 2 and all(
        "tile" in keys for keys in last_shuffles
    ), last_shuffles
