import random
import re
from itertools import chain

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow import expected_sql
from rosterflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from rosterflow.llm.jobs import benchmark_overlap
from rosterflow.llm.ragged import Ragged
from rosterflow.llm.suffix_array import SuffixArray
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    physical_plan,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def common_prefix_length(left: list, right: list) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    doc_words = split_words(text)
    hit_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        min_length = min(ngram_size, len(item_words))
        for start in range(len(item_words)):
            for offset in range(len(doc_words)):
                if (
                    length := common_prefix_length(
                        item_words[start:], doc_words[offset:]
                    )
                ) >= min_length:
                    hit_positions |= set(range(offset, offset + min_length))
                    item_ids.add("" if item_id is None else str(item_id))
                    longest_match = max(longest_match, length)
    return len(doc_words), len(hit_positions), sorted(item_ids), longest_match


def generate_random_text(seed: int, count: int) -> str:
    return "".join(
        random.Random(seed).choices(["a ", "B,", "b\n", "é-", "É ", "c_"], k=count)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_suffix_array_is_sorted(sequences):
    index = SuffixArray(
        Ragged.of_lengths(
            np.array(list(chain(*sequences)), np.int32), list(map(len, sequences))
        )
    )
    text = index.text.values.tolist()
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_benchmark_overlap_matches_reference_ngram_join(spark, sample_data):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
    expected = conn.sql(expected_sql.build_statement("benchmark_overlap"))
    actual_df = benchmark_overlap(spark, sample_data)
    assert (
        actual_df.columns == expected.columns
        and not actual_df.filter("contaminated").isEmpty()
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 150], ids=["one block", "several blocks"]
)
def test_contamination_metrics_match_brute_force(spark, block_bytes):
    items = [(n, generate_random_text(n, 3 + 2 * n)) for n in range(12)]
    items += [
        (3, generate_random_text(3, 9)),
        (20, None),
        (21, "?!"),
        (None, "two WORDS"),
        (100, "a a a a a a"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[11][1],
        *(generate_random_text(100 + n, n) for n in range(90)),
    ]
    rows_by_id = collect_by_key(
        find_contamination(
            documents(spark, texts).coalesce(2),
            make_df(spark, items, ITEM_SCHEMA),
            5,
            5,
            block_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.longest_match,
        ) == reference_contamination(text, items, 5)


def test_finds_longest_match_per_suffix_across_shards(spark):
    texts = [generate_random_text(100 + n, 60) for n in range(30)]
    item = generate_random_text(1, 25)
    matches_df = find_longest_matches(
        documents(spark, texts).repartition(4),
        make_df(spark, [(7, item)], ITEM_SCHEMA),
        min_words=3,
    )
    expected = []
    for start in range(25):
        doc_suffixes = (
            (doc_id, offset, split_words(text)[offset:])
            for doc_id, text in enumerate(texts)
            for offset in range(60)
        )
        neg_length, doc_id, offset = min(
            (-common_prefix_length(split_words(item)[start:], suffix), *position)
            for *position, suffix in doc_suffixes
        )
        expected += [("7", start, -neg_length, doc_id, offset)] * (-neg_length >= 3)
    assert sorted(matches_df.collect()) == expected


def test_five_percent_overlap_is_contaminated_and_matches_do_not_span_documents(spark):
    passage = generate_text(1, 13)
    passage_parts = passage.split(" ", 6)
    texts = [
        f"{generate_text(2, 247)} {passage}",
        f"{generate_text(2, 248)} {passage}",
        " ".join(passage_parts[:6]),
        passage_parts[6],
    ]
    rows = [
        (None, text, None, None)
        for text in [*texts, f"{generate_text(3, 400_000)} {passage.upper()}"]
    ] * 2
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA)).coalesce(1)
    benchmark_df = make_df(spark, [(1, passage)], ITEM_SCHEMA)
    contamination_df = find_contamination(docs_df, benchmark_df)
    assert "Exchange" not in physical_plan(contamination_df)
    assert [row.spans for row in contamination_df.collect()] == [
        [(247, 260)],
        [(248, 261)],
        [],
        [],
        [(400_000, 400_013)],
    ] * 2
    assert drop_contaminated(docs_df, benchmark_df).collect() == [
        row for row in docs_df.collect() if row.text != texts[0]
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    [row] = find_contamination(
        documents(spark, ["a b"]), make_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
