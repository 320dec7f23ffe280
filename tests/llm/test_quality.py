import re
from collections import Counter

import numpy as np
import pytest

from rosterflow.llm.jobs import quality_verdicts
from rosterflow.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    build_signal_sketches,
    compute_text_counts,
    compute_thresholds,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    words,
)


def counted_by_hand(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_quality_counts(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def generate_tabular_text(seed: int) -> str:
    return " ".join(f"{word}|" for word in words(seed, 60))


def test_corpus_counts_match_reference_and_verdicts_agree_with_labels(
    spark, sample_data
):
    actual = collect_by_key(quality_verdicts(spark, sample_data))
    for doc in read_table_rows(sample_data, "documents"):
        row = actual[doc["doc_id"]]
        assert get_quality_counts(row) == counted_by_hand(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (label["quality"], actual[label["doc_id"]])
        for label in read_table_rows(sample_data, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.95
    )
    assert np.mean([row.kept for is_good, row in labelled_rows if not is_good]) < 0.35


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\x01 a b c a b c\x01",
        "a b c 1 a b c 10 a b",
        "x\n \nx\n \nx\r",
        generate_text(1, 60_000) * 2,
    ]
    actual = collect_by_key(evaluate_quality(documents(spark, texts)))
    assert [get_quality_counts(actual[doc_id]) for doc_id in range(len(texts))] == list(
        map(counted_by_hand, texts)
    )
    assert not any(row.kept for row in actual.values())


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark, either_join):
    rows = [(n, generate_text(n, 60), "en", "books") for n in range(120)]
    rows += [(n, generate_tabular_text(n), "en", None) for n in range(200, 230)]
    rows += [
        (1000, generate_tabular_text(1), "en", "books"),
        (1001, generate_tabular_text(1), "en", None),
    ]
    rows += [
        (1002, generate_tabular_text(1), "en", "rare"),
        (1003, generate_text(1, 60), None, "rare"),
    ]
    actual = collect_by_key(
        evaluate_quality(
            make_df(spark, rows, DOCUMENT_SCHEMA), QualityRules(min_group_docs=20)
        )
    )
    assert [(actual[n].kept, actual[n].basis) for n in range(1000, 1004)] == [
        (False, "source"),
        (True, "source"),
        (False, "language"),
        (True, "corpus"),
    ]
    assert actual[1000].broken_rules == ["symbols_per_word"]
    assert all(actual[n].kept for n in actual if n < 1000)


def test_thresholds_from_merged_sketches_approximate_exact_quartiles(spark):
    texts = [" ".join(["w" * length] * 2) for length in range(1, 201)]
    counts_df = compute_text_counts(documents(spark, texts))
    sketches_df = build_signal_sketches(counts_df.where("doc_id % 2 = 0")).union(
        build_signal_sketches(counts_df.where("doc_id % 2 = 1"))
    )
    [group] = compute_thresholds(sketches_df, QualityRules(spreads=0)).collect()
    assert tuple(group.fences.mean_word_length) == pytest.approx((50, 150), rel=0.01)


def test_filtering_preserves_duplicate_rows_and_all_columns(spark):
    valid_row = (None, generate_text(1, 50), "en", "web")
    short_row = (None, generate_text(2, 49), "en", "web")
    docs_df = with_clashing_columns(
        make_df(spark, [valid_row, valid_row, short_row], DOCUMENT_SCHEMA)
    )
    assert drop_low_quality(docs_df).collect() == docs_df.collect()[:2]


def test_empty_input_returns_no_rows_and_counting_uses_no_python_udfs(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    sketches_df = build_signal_sketches(
        compute_text_counts(documents(spark, ["a b"]).repartition(2))
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(sketches_df))
