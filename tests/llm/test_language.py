import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.jobs import predicted_languages
from rosterflow.llm.language import (
    LanguageFilters,
    drop_unknown_languages,
    fit_language_filters,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    physical_plan,
    read_table_rows,
    with_clashing_columns,
)


def generate_synthetic_text(language: int, seed: int, count: int = 60) -> str:
    """Generate text in a synthetic language with its own alphabet of five CJK ideographs."""
    rng = random.Random(seed)
    alphabet = [chr(0x4E00 + 5 * language + i) for i in range(5)]
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(count))


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rows = [
        (n, generate_synthetic_text(n % 11, n), f"l{n % 11:02}", None)
        for n in range(220)
    ]
    rows += [
        (500, generate_synthetic_text(3, 500), "l07", None),
        (501, "unlabelled", None, None),
        (502, None, "none", None),
    ]
    return fit_language_filters(make_df(spark, rows, DOCUMENT_SCHEMA))


def test_predicts_language_of_held_out_documents(spark, sample_data):
    predictions = collect_by_key(predicted_languages(spark, sample_data))
    docs = read_table_rows(sample_data, "documents")
    assert all(
        predictions[doc["doc_id"]].held_out
        == (zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1)
        for doc in docs
    )
    held_out_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert np.mean(held_out_correct) > 0.95 and all(
        0 <= row.score <= 1 for row in predictions.values()
    )


def test_distinguishes_more_languages_than_bits_in_a_byte(spark, filters):
    predictions = collect_by_key(
        identify_languages(
            documents(
                spark, [generate_synthetic_text(n, 1000 + n, 5) for n in range(11)]
            ),
            filters,
        )
    )
    assert [predictions[n].lang_pred for n in range(11)] == [
        f"l{n:02}" for n in range(11)
    ]
    assert (
        len(filters.languages) == 11
        and min(row.score for row in predictions.values()) > 0.8
    )


def test_long_text_is_not_truncated(spark, filters):
    text = f"{generate_synthetic_text(1, 1, 30_000)} {generate_synthetic_text(2, 2, 50_000)}"
    [row] = identify_languages(documents(spark, [text]), filters).collect()
    assert row.lang_pred == "l02"


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_largest_language(
    spark, filters
):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    predictions_df = identify_languages(docs_df, filters)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    for row in predictions_df.collect():
        assert (row.lang_pred, row.score) == (
            "l07" if any(map(str.isalpha, row.text or "")) else "und",
            0,
        )


def test_saturated_filter_false_positives_do_not_inflate_score():
    saturated_filters = LanguageFilters.of(
        {"noise": np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500_000)}
    )
    text = " ".join(
        generate_synthetic_text(language, language, 200) for language in range(40)
    ).encode()
    _, [score] = saturated_filters.predict(pa.array([text]))
    assert saturated_filters.false_positive_rates[0] > 0.4 and score < 0.05


def test_filtering_evaluates_udf_once_and_preserves_columns(spark, filters):
    docs_df = with_clashing_columns(
        documents(spark, [generate_synthetic_text(4, 1), "plain English", None])
    ).repartition(1)
    filtered_df = drop_unknown_languages(docs_df, filters)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect()


def test_handles_empty_training_set_and_empty_input(spark, filters):
    empty_filters = fit_language_filters(documents(spark, []))
    assert [
        row.lang_pred
        for row in identify_languages(
            documents(spark, ["text"]), empty_filters
        ).collect()
    ] == ["und"]
    assert [
        row.text
        for row in drop_unknown_languages(
            documents(spark, ["text", "1"]), empty_filters
        ).collect()
    ] == ["text"]
    assert identify_languages(documents(spark, []), filters).collect() == []
