"""The documents and email address injected by these tests are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from rosterflow.llm.sentence_pieces import decode_pieces
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_df,
    read_table_rows,
    with_clashing_columns,
)

COLUMNS = f"{DOCUMENT_SCHEMA}, n_chars long"


@pytest.fixture(scope="module")
def planted(small_data) -> dict[int, str | None]:
    """Build documents from corpus words to exercise each pipeline stage, keyed by document ID."""
    english_words = " ".join(
        doc["text"]
        for doc in read_table_rows(small_data, "documents")
        if doc["lang"] == "en"
    ).split()
    alpha_words = [word for word in english_words if word.isalpha()]
    clean_text = " ".join(alpha_words[:1400:7])
    other_text = " ".join(alpha_words[3:1400:7])
    benchmark_text = read_table_rows(small_data, "benchmark")[0]["text"]
    texts = [
        clean_text,
        clean_text.upper(),
        f"{clean_text} the end",
        None,
        "",
        "1 2 3",
        "漢字かな " * 50,
        benchmark_text,
    ]
    texts.append(f"{other_text} ann@example.org")
    return dict(enumerate(texts, 1_000_000))


def test_each_stage_processes_previous_stage_output(
    spark, small_data, planted, tmp_path
):
    injected_df = make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in planted.items()],
        COLUMNS,
    )
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet").union(injected_df)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_data}/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    retained_indices = [
        sorted(
            row.doc_id - 1_000_000
            for row in stage_df.collect()
            if row.doc_id in planted
        )
        for stage_df in stage_dfs
    ]
    assert retained_indices == [[0, 1, 2, 7, 8], [0, 7, 8], [0, 8], [0, 8]]
    assert stage_dfs[0].count() >= 0.99 * (docs_df.count() - 4)
    redacted = {
        row.doc_id: row.text
        for row in stage_dfs[-1].filter("n_chars = length(text)").collect()
    }
    assert redacted[1_000_000] == planted[1_000_000] and redacted[1_000_008].endswith(
        " [EMAIL]"
    )
    assert {
        (row.doc_id, row.text) for row in decode_pieces(encoded_df).collect()
    } == set(redacted.items())


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, small_data, planted
):
    rows = [(doc_id, text, "en", None, None) for doc_id, text in planted.items()]
    rows += [
        rows[0],
        (None, None, None, None, None),
        (5, f"{planted[1_000_008]} " * 500, "en", None, None),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows, COLUMNS))
    expected_counts = {
        "language_id": 2,
        "near_duplicates": 1,
        "decontamination": 2,
        "personal_data": 2,
        "sentence_pieces": 6,
    }
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, small_data)
        assert name == "sentence_pieces" or result_df.columns == docs_df.columns
        assert (
            Counter(row.doc_id for row in result_df.collect())[1_000_000]
            == expected_counts[name]
        )


def test_empty_corpus_returns_no_rows(spark, small_data, tmp_path):
    make_df(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
