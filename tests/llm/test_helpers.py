import re
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.llm.components import find_component_roots
from rosterflow.llm.expressions import merged_spans, prefix_sums
from rosterflow.llm.ragged import sort_with_indices, split_words
from rosterflow.llm.scratch import Scratch
from rosterflow.llm.workers import iter_chunks
from rosterflow.session import get_shared_dir
from tests.llm.corpus import make_df


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aBé 漢\n.")))
def test_split_words_matches_regex_tokenization(texts):
    word_ids, vocabulary = split_words(
        pa.array(["ignored", *texts], pa.string())[1:], b" \n"
    )
    actual = [
        [vocabulary[word_id].as_py().decode() for word_id in row] for row in word_ids
    ]
    assert actual == [
        re.findall("[^ \n]+", (text or "").replace("B", "b")) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_sort_is_stable_for_small_and_large_keys(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert list(zip(sorted_keys, indices)) == sorted(
        (key, i) for i, key in enumerate(keys)
    )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cccc", "dddd"])
    assert list(iter_chunks(texts, 10)) == [slice(0, 3), slice(3, 6)]
    assert list(iter_chunks(texts[:0], 10)) == []


def test_prefix_sums_accumulate_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 512, 700)]
    df = make_df(spark, [(numbers,) for numbers in arrays], "numbers array<int>")
    actual = [sums for (sums,) in df.select(prefix_sums(F.col("numbers"))).collect()]
    assert actual == [list(accumulate(numbers, initial=0)) for numbers in arrays]


def test_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [(20, 22), (0, 10), (2, 3), (9, 12), (12, 14), (20, 22)]
    df = make_df(
        spark, [(spans,), ([],)], "spans array<struct<start: long, end: long>>"
    )
    actual = [row[0] for row in df.select(merged_spans(F.col("spans"))).collect()]
    assert actual == [[(0, 12), (12, 14), (20, 22)], []]


def test_component_root_is_smallest_node_and_scratch_files_are_removed(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 110)),
        (300, 300),
    ]
    with Scratch(spark, "components-test") as scratch:
        roots = dict(
            find_component_roots(
                make_df(spark, edges, "a long, b long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 110), 200], 100
    )
    assert not list(Path(get_shared_dir(spark)).glob("components-test*"))
