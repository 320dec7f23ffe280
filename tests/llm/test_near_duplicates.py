import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.jobs import duplicate_groups
from rosterflow.llm.minhash import MinHashLSH
from rosterflow.llm.near_duplicates import (
    TaskLimits,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
    words,
)

TRIGRAM_SIMILARITY = MinHashLSH(shingle_words=3, min_percent=85)


def reference_clusters(
    texts: list[str | None], similarity: MinHashLSH
) -> list[tuple[int, int]]:
    shingle_size = similarity.shingle_words
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= similarity.min_percent * len(shingle_sets[i] | shingle_sets[j]):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


def apply_random_edits(original: list[str], seed: int, num_edits: int) -> list[str]:
    edited = list(original)
    for i, word in zip(
        random.Random(seed).sample(range(len(original)), num_edits),
        words(seed, num_edits),
    ):
        edited[i] = word
    return edited


def make_edge_case_corpus() -> list[str | None]:
    """Build copies above and below the threshold, a transitive chain, templated texts with near-duplicates, and edge cases."""
    original = words(1, 200)
    template = words(2, 90)
    chain = [words(3, 150)]
    texts = [apply_random_edits(original, seed, seed % 9) for seed in range(100, 190)]
    texts += [apply_random_edits(texts[i], 900 + i, 1) for i in range(20)]
    for seed in range(200, 215):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    templated = [template + words(seed, 4 + seed % 25) for seed in range(300, 380)]
    texts += chain + templated + [[*text, "again"] for text in templated[::7]]
    corpus = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
        + ["TWO\tWORDS", "two words x"]
    )
    random.Random(0).shuffle(corpus)
    return corpus


def test_corpus_groups_match_all_pairs_reference(spark, sample_data):
    assert_matches_sql(
        duplicate_groups(spark, sample_data), sample_data, "duplicate_groups"
    )


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (MinHashLSH(), TaskLimits()),
        (
            TRIGRAM_SIMILARITY,
            TaskLimits(bucket_docs=6, block_shingles=2500, doc_shingles=1),
        ),
    ],
    ids=["whole", "overfull buckets and split clusters"],
)
def test_edge_case_groups_match_reference_clusters(spark, similarity, limits):
    texts = make_edge_case_corpus()
    actual = collect_by_key(
        find_near_duplicate_groups(documents(spark, texts), similarity, limits)
    )
    groups = [
        (actual[doc_id].n_shingles, actual[doc_id].component_id)
        for doc_id in range(len(texts))
    ]
    assert groups == reference_clusters(texts, similarity)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual.values())


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words_a = words(1, 102)
    words_b = words(2, 102)
    prefix = generate_text(3, 100_000)
    texts = [words_a, words_a[:87], words_b, words_b[:86]]
    long_texts = [
        f"{prefix} {generate_text(4, 30_000)}",
        f"{prefix} {generate_text(5, 30_000)}",
        f"{prefix} {generate_text(4, 29_000)}",
    ]
    actual = collect_by_key(
        find_near_duplicate_groups(
            documents(spark, [*map(" ".join, texts), *long_texts]), TRIGRAM_SIMILARITY
        )
    )
    assert [actual[doc_id].component_id for doc_id in range(7)] == [0, 0, 2, 3, 4, 5, 4]


def test_sketch_distances_estimate_high_jaccard_similarities():
    original = words(1, 1000)
    texts = [
        " ".join(apply_random_edits(original, seed, seed % 30))
        for seed in range(30, 120)
    ]
    first, *others = shingle_sets = TRIGRAM_SIMILARITY.shingle_sets(pa.array(texts))
    _, sketches = TRIGRAM_SIMILARITY.summarize(shingle_sets)
    exact = [
        len(np.intersect1d(first, other)) / len(np.union1d(first, other))
        for other in others
    ]
    estimated = list(
        map(
            TRIGRAM_SIMILARITY.estimate,
            np.bitwise_count(sketches[1:] ^ sketches[0]).sum(axis=1),
        )
    )
    assert np.abs(np.subtract(estimated, exact)).mean() < 0.02
    assert 0.7 < TRIGRAM_SIMILARITY.estimate(TRIGRAM_SIMILARITY.max_distance) < 0.8


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, None),
        (8, None),
        (None, text),
        (5, other_text),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(
        ((row.doc_id, row.text, row.kept) for row in deduplicated_df.collect()), key=str
    )
    assert actual == sorted([(*row, "mine") for row in rows[2:]], key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
