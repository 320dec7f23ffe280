import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.gumbel_search import GumbelTopKSampler, log_inclusion
from rosterflow.llm.jobs import sampled_segmentations
from rosterflow.llm.lattice import load_pieces
from rosterflow.llm.sentence_pieces import decode_pieces, sample_segmentations
from rosterflow.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

ALPHA = 0.2


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_vocabulary(None, SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def processor(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def all_segmentations(
    model: bytes, processor: SentencePieceProcessor, text: str
) -> dict[tuple, float]:
    """Return the probability of every segmentation of `text`. Each character must be a vocabulary piece."""

    def enumerate_paths(suffix: str) -> list[tuple]:
        splits = [
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, remainder in splits
                if piece_id
                for tail in enumerate_paths(remainder)
            ]
            if suffix
            else [()]
        )

    log_probs = load_pieces(model).log_probs
    weights = {
        ids: math.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in enumerate_paths("▁" + text.replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def build_unigram_model(
    scores: dict[str, float], squeezes_spaces: bool = False
) -> bytes:
    """Serialize a synthetic unigram model with byte fallback as a protobuf, field by field."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(piece, score, normal_type) for piece, score in scores.items()
    ]
    byte_fallback = encode_field(2, bytes.fromhex("980201"))
    normalizer = encode_field(3, bytes([4 << 3, squeezes_spaces]))
    return b"".join([*pieces, byte_fallback, normalizer])


def drawn(model: bytes, text: str, num_seeds: int, k: int):
    return GumbelTopKSampler(
        pa.array([text] * num_seeds), np.arange(num_seeds), load_pieces(model), ALPHA, k
    ).run()


def test_k_above_segmentation_count_returns_each_segmentation_once(model, processor):
    exact_probs = all_segmentations(model, processor, "to be")
    samples, thresholds = drawn(model, "to be", 1, len(exact_probs) + 3)
    actual = [
        (tuple(sample.ids.values), math.exp(sample.log_probs[0]))
        for sample in samples
        if len(sample.texts)
    ]
    assert len(actual) == len(exact_probs) and dict(actual) == pytest.approx(
        exact_probs
    )
    assert log_inclusion(samples[0].log_probs, thresholds) == 0


def test_unigram_segmentations_and_probabilities_match_model_scores():
    model = build_unigram_model(
        {
            "▁": -1.5,
            "a": -2.25,
            "b": -2.5,
            "▁a": -1.75,
            "ab": -3.0,
            "ba": -4.5,
            "▁ab": -3.25,
        }
    )
    processor = SentencePieceProcessor(model_proto=model)
    text = "abab é aba"
    paths = map(tuple, processor.nbest_encode_as_ids(text, 500))
    weights = {
        ids: math.exp(ALPHA * sum(map(processor.get_score, ids))) for ids in paths
    }
    samples, _ = drawn(model, text, 1, len(weights) + 3)
    actual = {
        tuple(sample.ids.values): math.exp(sample.log_probs[0])
        for sample in samples
        if len(sample.texts)
    }
    assert 1 < len(weights) < 500
    assert actual == pytest.approx(
        {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    )


def test_rejects_model_that_normalizes_text():
    with pytest.raises(ValueError, match="change nothing else"):
        load_pieces(build_unigram_model({"▁": -1.5}, squeezes_spaces=True))


def test_first_two_samples_follow_sampling_without_replacement(model, processor):
    exact_probs = all_segmentations(model, processor, "in there")
    num_seeds = 20_000
    second_draw_probs = {
        ids: sum(
            q * p / (1 - q) for first_ids, q in exact_probs.items() if first_ids != ids
        )
        for ids, p in exact_probs.items()
    }
    for sample, probs in zip(
        drawn(model, "in there", num_seeds, 2)[0], (exact_probs, second_draw_probs)
    ):
        counts = Counter(map(tuple, sample.ids))
        assert set(counts) <= set(probs)
        assert all(
            abs(counts[ids] - num_seeds * p) < 5 * math.sqrt(num_seeds * p) + 3
            for ids, p in probs.items()
        )


def test_inclusion_probabilities_give_unbiased_estimates(model, processor):
    exact_probs = all_segmentations(model, processor, "in there")
    num_seeds = 10_000
    samples, thresholds = drawn(model, "in there", num_seeds, 4)
    weights = [
        np.exp(sample.log_probs - log_inclusion(sample.log_probs, thresholds))
        for sample in samples
    ]
    estimated_length = (
        sum(weight @ sample.ids.lengths for weight, sample in zip(weights, samples))
        / num_seeds
    )
    assert np.sum(weights) / num_seeds == pytest.approx(1, rel=0.02)
    assert estimated_length == pytest.approx(
        sum(len(ids) * p for ids, p in exact_probs.items()), rel=0.02
    )


def test_finds_alternative_segmentations_at_end_of_long_text(model):
    samples, _ = drawn(model, "1234567890" * 300 + "the", 1, 5)
    assert (
        len({tuple(sample.ids.values) for sample in samples if len(sample.texts)}) == 4
    )


def test_each_document_has_distinct_samples_decodable_by_sentencepiece(
    spark, small_data, processor
):
    samples_by_doc = defaultdict(set)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_data, "documents")
    }
    for row in sampled_segmentations(spark, small_data).collect():
        assert (
            processor.decode(row.ids) == texts[row.doc_id]
            and row.round_trip
            and row.n_pieces == len(row.ids)
        )
        assert row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0
        samples_by_doc[row.doc_id].add(tuple(row.ids))
    assert {
        doc_id: len(samples) for doc_id, samples in samples_by_doc.items()
    } == dict.fromkeys(texts, 3)


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    actual = decode_pieces(
        sample_segmentations(with_clashing_columns(documents(spark, texts)))
    ).collect()
    assert {(row.doc_id, row.text) for row in actual} == {
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    }
    assert [
        (row.ids, row.log_prob, row.log_inclusion) for row in actual if row.doc_id < 2
    ] == [([], 0, 0)] * 2


def test_samples_depend_only_on_seed_key_and_text(spark):
    rows = [(key, generate_text(1, 40), None, None) for key in (1, 1, 2, None)] + [
        (3, generate_text(2, 90), None, None)
    ]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA)

    def count_samples(df, seed=0):
        sampled_rows = sample_segmentations(df, seed=seed).collect()
        return Counter(
            (row.doc_id, tuple(row.ids), row.log_inclusion) for row in sampled_rows
        )

    baseline = count_samples(docs_df.coalesce(1))
    assert baseline == count_samples(docs_df.repartition(4))
    assert len({ids for _, ids, _ in baseline}) == 12 and not set(baseline) & set(
        count_samples(docs_df, seed=1)
    )


def test_decoding_skips_null_control_and_out_of_range_ids(spark, processor):
    hello_ids = processor.encode("Hello")
    ids_df = make_df(
        spark,
        [(None,), ([],), ([1, *hello_ids, None, 2, -5, 99_999],), ([3 + 0xFF],)],
        "ids array<int>",
    )
    assert [row.text for row in decode_pieces(ids_df).collect()] == [
        "",
        "",
        "Hello",
        "�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(sample_segmentations(documents(spark, []))).collect() == []
