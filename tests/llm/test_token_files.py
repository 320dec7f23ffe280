import zlib
from collections import Counter
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterflow.llm.grammar import Grammar
from rosterflow.llm.jobs import token_file_index
from rosterflow.llm.ragged import Ragged
from rosterflow.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from rosterflow.llm.vocabularies import BYTE_BPE_FILE, read_vocabulary
from rosterflow.llm.word_encoder import WordEncoder, word_encoder
from rosterflow.session import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def definition() -> bytes:
    return read_vocabulary(None, BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_ragged(sequences: list[list[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array(list(chain(*sequences)), np.int64), [len(ids) for ids in sequences]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(5, 7), max_size=80), max_size=6),
    st.integers(2, 4),
    st.data(),
)
def test_grammar_round_trips_documents_and_token_ranges(sequences, min_count, data):
    grammar = Grammar.compress(make_ragged(sequences), min_count)
    ids = list(chain(*sequences))
    assert [row.tolist() for row in grammar.expand()] == sequences
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(0, len(ids) + 3))
    assert grammar.ids_between(start, stop).tolist() == ids[start:stop]


def test_repeats_compress_into_nested_rules_until_no_frequent_pairs_remain():
    passage = np.random.default_rng(0).permutation(500).tolist()
    noise = np.random.default_rng(1).integers(600, 610, 5000).tolist()
    grammar = Grammar.compress(make_ragged([passage] * 8 + [[900] * 4096, noise]), 4)
    assert (
        grammar.documents.lengths[:8].tolist() == [1] * 8
        and grammar.documents.lengths[8] <= 4
    )
    assert (
        max(
            Counter(
                chain(*(pairwise(row.tolist()) for row in grammar.documents))
            ).values()
        )
        < 4
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"aZ9 \n\t\r.'s!é€  \u0085\x1c漢😀", "'ll", "  ", "<|endoftext|>", "the"]
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(definition, encode, parts):
    [ids] = word_encoder(definition).encode(pa.array(["".join(parts)]))
    assert ids.tolist() == encode("".join(parts))


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = read_vocabulary(None, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    actual = [
        ids.tolist()
        for ids in WordEncoder(tokenizer_json).encode(pa.array(EDGE_CASE_TEXTS))
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]


def test_corpus_is_read_back_in_doc_id_order(spark, small_data, encode):
    actual = collect_by_key(token_file_index(spark, small_data))
    start = 0
    for doc in sorted(
        read_table_rows(small_data, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*encode(doc["text"]), EOS_TOKEN_ID], "<u4")
        assert actual.pop(doc["doc_id"])[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not actual


def test_edge_case_and_long_texts_round_trip_across_files_and_shards(
    spark, tmp_path, encode
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 2_000) * 20,
        *(generate_text(n, 30) for n in range(60)),
    ]
    path = str(tmp_path / "tokens")
    expected = [[*encode(text), EOS_TOKEN_ID] for text in texts]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_clashing_columns(documents(spark, texts)).repartition(3),
            path,
            EOS_TOKEN_ID,
            shard_bytes=500,
        )
    actual = sorted(read_token_files(spark, path).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]
    token_stream = list(chain(*expected))
    range_rows = sorted(
        read_token_range(
            spark, path, len(token_stream) - 9000, len(token_stream) - 5
        ).collect()
    )
    assert (
        len(range_rows) > 5
        and list(chain(*(row.ids for row in range_rows))) == token_stream[-9000:-5]
    )


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    rows = [
        (4, "same", None, None),
        (4, "same", None, None),
        (None, None, None, None),
        (-1, "a b", None, None),
    ]
    write_token_files(
        make_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path / "tokens"), EOS_TOKEN_ID
    )
    actual = (
        read_token_files(spark, str(tmp_path / "tokens"))
        .orderBy("start")
        .drop("ids")
        .collect()
    )
    assert actual == [(None, 0, 1), (-1, 1, 3), (4, 4, 2), (4, 6, 2)]


def test_empty_input_writes_files_with_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
