"""Tests that check the distributed operators against plain Python reference implementations."""

from collections import deque
from itertools import accumulate, combinations, count
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from rosterflow.functions.numbers import floor_div
from rosterflow.operators import graph, joins, similarity
from rosterflow.operators.joins import (
    Lookup,
    lookup_join,
    prefilter_by_keys,
    semi_join,
    anti_join,
)
from rosterflow.operators.sequences import (
    NUMBERS_PER_BLOCK,
    BlockedOrdering,
    order_by_send_time,
    running_count,
    running_max,
    asof_join_min,
    with_previous,
    with_rank,
)
from rosterflow.plans.privacy.identities import erasure_reach
from rosterflow.plans.store.accounts import near_duplicates
from rosterflow.session import session_settings
from tests.builders import (
    make_df,
    make_message,
    make_profile,
    make_request,
    make_stored_profile,
    table,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted


@pytest.fixture
def series() -> dict[str, list[tuple[int, int]]]:
    """Return (position, value) pairs for each key, sorted by position."""
    rng = Random(1)
    return {
        key: [
            (position, rng.randrange(100))
            for position in sorted(rng.sample(range(-200, 200), size))
        ]
        for key, size in (("busy", 250), ("sparse", 12), ("single", 1))
    }


def rows_per_task(rows) -> list[int]:
    return [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]


def make_series_df(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    return make_df(spark, "key string, position long, value long", rows)


@pytest.fixture(params=[(7,), (5, 40)], ids=["one cut", "two cuts"])
def small_blocks(request) -> BlockedOrdering:
    return BlockedOrdering(
        ["key"],
        ["position"],
        [floor_div(F.col("position"), size) for size in request.param],
    )


def test_with_previous_crosses_block_boundaries(spark, series, small_blocks):
    result_df = with_previous(make_series_df(spark, series), small_blocks, ["value"])
    expected = [
        (key, position, previous_value)
        for key, points in series.items()
        for (position, _), previous_value in zip(
            points, [None, *(value for _, value in points)]
        )
    ]
    assert_same_rows(
        collect_sorted(result_df, "key", "position", "previous.value"), expected
    )


def test_running_aggregates_carry_across_blocks(spark, series, small_blocks):
    df = running_max(
        make_series_df(spark, series),
        small_blocks,
        "highest",
        F.col("value"),
        own_row=False,
    )
    df = running_count(df, small_blocks, "odd", F.col("value") % 2 == 1)
    expected = []
    for key, points in series.items():
        positions, values = zip(*points)
        odd_counts = accumulate(value % 2 for value in values)
        expected += [
            (key, *fields)
            for fields in zip(positions, [None, *accumulate(values, max)], odd_counts)
        ]
    assert_same_rows(collect_sorted(df, "key", "position", "highest", "odd"), expected)


def test_ordering_distributes_rows_with_same_key_and_timestamp_across_tasks(spark):
    num_rows = 24 * NUMBERS_PER_BLOCK
    skewed_df = spark.range(num_rows).selectExpr(
        "'busy' as key",
        "timestamp_ntz '2023-12-01' as msg_ts",
        "0L as msg_partition",
        "id as msg_offset",
    )
    ordering = order_by_send_time("key")
    validated_dfs = (
        with_previous(skewed_df, ordering, ["msg_offset"]).filter(
            "coalesce(previous.msg_offset, -1) = msg_offset - 1"
        ),
        running_count(skewed_df, ordering, "number", F.lit(True)).filter(
            "number = msg_offset + 1"
        ),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for row_counts in map(rows_per_task, validated_dfs):
            assert sum(row_counts) == num_rows and max(row_counts) < num_rows / 3


def test_asof_join_returns_min_value_at_or_after_position(spark, series):
    probes = [
        (key, position)
        for key in (*series, "unknown")
        for position in range(-210, 210, 3)
    ]
    probes_df = make_df(spark, "key string, position long", probes)
    joined_df = asof_join_min(
        probes_df, make_series_df(spark, series), "key", "position", "value", 7, 21
    )
    expected = [
        (
            key,
            start,
            min(
                (value for position, value in series.get(key, []) if position >= start),
                default=None,
            ),
        )
        for key, start in probes
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_ranks_are_consecutive_across_range_partitions(spark):
    rows = [(i % 3, f"name{i}") for i in range(500)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_rank(
            make_df(spark, "day int, name string", rows), ["day", "name"], "rank"
        )
    assert collect_sorted(ranked_df) == [
        (*row, rank) for rank, row in enumerate(sorted(rows), start=1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_join, how):
    keys = ["busy"] * 200 + ["rare", "unknown", None]
    df = make_df(spark, "id int, key string", list(enumerate(keys)))
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("busy", 1), ("busy", 2), ("rare", 3), ("unused", 4), (None, 5)],
    )
    assert collect_sorted(
        lookup_join(df, Lookup.of(lookup_df), ["key"], ["id"], how)
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_join_salts_hot_key_above_broadcast_threshold(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        assert Lookup.of(
            make_df(spark, "key int, text string", [(1, "short")])
        ).fits_broadcast()
        lookup = Lookup.of(make_df(spark, "key int, text string", [(1, "long" * 300)]))
        df = make_df(spark, "id int, key int", [(i, 1) for i in range(4000)])
        unsalted_counts = rows_per_task(df.join(lookup.hinted(), "key"))
        salted_counts = rows_per_task(lookup_join(df, lookup, ["key"], ["id"]))
    assert unsalted_counts == [4000]
    assert sum(salted_counts) == 4000 and max(salted_counts) < 2000


@pytest.mark.parametrize(
    "filter_words", [1, 2, 1000], ids=["overfull", "crowded", "sparse"]
)
def test_semi_and_anti_joins_are_exact_regardless_of_key_filter_saturation(
    spark, either_join, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    rows = [(f"text{i}", i % 2, i) for i in range(400)]
    wide_df = make_df(spark, "text string, part long, id long", rows)
    key_lookup = Lookup.of(
        make_df(spark, "id long, part long", [(i, 0) for i in range(50)])
    )
    expected_matches = {row for row in rows if row[1] == 0 and row[2] < 50}
    assert collect_sorted(semi_join(wide_df, key_lookup, ["part", "id"])) == sorted(
        expected_matches
    )
    assert collect_sorted(anti_join(wide_df, key_lookup, ["part", "id"])) == sorted(
        set(rows) - expected_matches
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    key = F.col("id")
    actual = {
        row.id
        for row in prefilter_by_keys(
            spark.range(100_000), key, spark.range(0, 100_000, 97), key
        ).collect()
    }
    expected = set(range(0, 100_000, 97))
    assert expected <= actual and len(actual) < len(expected) + 10


def make_mixed_graph_edges() -> list[tuple[str, str]]:
    """Build the edges of a long chain, a star, a cycle and a random subgraph, with shuffled node names."""
    rng = Random(2)
    names = [f"n{i:03d}" for i in rng.sample(range(700), 700)]
    index_pairs = [
        *((i, i + 1) for i in range(300)),
        *((310, i) for i in range(311, 400)),
        *((400 + i, 400 + (i + 1) % 20) for i in range(20)),
        *((rng.randrange(450, 700), rng.randrange(450, 700)) for _ in range(200)),
    ]
    return [(names[a], names[b]) for a, b in index_pairs if a != b]


def distances_from(source: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    adjacency = {source: []}
    for a, b in edges:
        adjacency.setdefault(a, []).append(b)
        adjacency.setdefault(b, []).append(a)
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def test_connected_components_match_bfs(spark):
    edges = make_mixed_graph_edges()
    components_df = graph.connected_components(
        make_df(spark, "a string, b string", edges)
    )
    actual = {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }
    assert actual == {frozenset(distances_from(a, edges)) for a, _ in edges}


def test_nearest_sources_match_bfs_in_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    edges = make_mixed_graph_edges()
    sources = [
        edges[0][0],
        edges[320][1],
        edges[390][0],
        edges[400][0],
        edges[-1][0],
        edges[-9][0],
        "isolated",
    ]
    relax_calls, original_relax = [], graph._relax
    monkeypatch.setattr(
        graph, "_relax", lambda *args: relax_calls.append(1) or original_relax(*args)
    )

    weighted_edges_df = make_df(spark, "a string, b string", edges).withColumn(
        "length", F.lit(1)
    )
    result_df = graph.nearest_sources(
        weighted_edges_df,
        make_df(spark, "node string", [(source,) for source in sources]),
    )

    shortest_paths = sorted(
        (hops, source, node)
        for source in sources
        for node, hops in distances_from(source, edges).items()
    )
    expected = {
        node: (node, hops, source) for hops, source, node in reversed(shortest_paths)
    }
    assert_same_rows(result_df.collect(), list(expected.values()))
    assert shortest_paths[-1][0] == 300 and len(relax_calls) < 40


def test_erasure_reach_converges_quickly_on_long_chain_of_multi_email_accounts(
    spark, tmp_path, monkeypatch
):
    original_relax = graph._relax
    call_counter = count(1)

    def relax_with_call_limit(*args):
        assert next(call_counter) < 40
        return original_relax(*args)

    monkeypatch.setattr(graph, "_relax", relax_with_call_limit)
    # Each account reuses the previous account's last email, so both of its identifiers link three emails.
    bodies = [
        make_profile(
            email=f"user{2 * account + i}",
            login__uuid=f"account-{account}",
            id__value=f"number-{account}",
        )
        for account in range(400)
        for i in range(3)
    ]
    data_dir = write_tables(
        tmp_path,
        profile_messages=[
            make_message(offset, body) for offset, body in enumerate(bodies)
        ],
        subject_requests=[make_request(1, "erase", "user0")],
    )
    expected = [(f"user{i}", (i + 1) // 2, "user0") for i in range(801)]
    assert collect_sorted(erasure_reach(spark, data_dir)) == sorted(expected)


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_names_with_common_prefix_generate_few_candidate_pairs(spark):
    rng = Random(4)
    names = {
        "ms anna velkova-lind of orin " + "".join(rng.choices(ascii_lowercase, k=8))
        for _ in range(3000)
    }
    df = make_df(
        spark, "country string, name string", [("Norland", name) for name in names]
    )
    assert similarity.generate_candidate_pairs(df, ["country"]).count() < len(names)


@pytest.mark.parametrize("names_per_bucket", [100, 2])
def test_near_duplicates_match_brute_force_comparison(
    spark, monkeypatch, names_per_bucket
):
    monkeypatch.setattr(similarity, "_NAMES_PER_BUCKET", names_per_bucket)
    rng = Random(3)

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *"abé日😀"])
                + name[index + rng.randrange(2) :]
            )
        return name

    base_names = ["", "aé", "ab😀ab", "ms anaé velko日本", "ms anna velkova-lind"]
    people = [
        (
            f"{size}-{i}",
            str(size),
            apply_random_edits(
                rng.choice(base_names[-2:] if size < 10 else base_names)
            ),
        )
        for size in (7, 8, 9, 60, 400)
        for i in range(size)
    ]
    rows = [
        make_stored_profile(
            email, country=country, full_name=name, birthdate="1970-01-01"
        )
        for email, country, name in people
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(sorted(people), 2)
        if a[1] == b[1]
        and abs(len(a[2]) - len(b[2])) <= 2
        and (distance := edit_distance(a[2], b[2])) <= 2
    ]
    assert_same_rows(
        near_duplicates(table(spark, "stored_profiles", rows)).collect(), expected
    )
