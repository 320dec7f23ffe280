"""Pipeline from raw documents to token ids. Each stage consumes the previous stage's output.

A stage takes a session, the documents and the data directory. All but the last preserve the input
columns. Nulls, empty texts, duplicate rows and empty tables are handled as documented by each operator:
the first stage drops texts that are null or contain no letters, and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.decontamination import drop_contaminated
from rosterflow.llm.language import drop_unknown_languages, fit_language_filters
from rosterflow.llm.near_duplicates import drop_near_duplicates
from rosterflow.llm.personal_data import redact_personal_data
from rosterflow.llm.sentence_pieces import sample_segmentations
from rosterflow.llm.tables import read_benchmark, read_corpus
from rosterflow.session import resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents in unknown languages."""
    return drop_unknown_languages(docs, fit_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, returning one row of piece ids per document and sampled segmentation."""
    return sample_segmentations(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`. Each writes Parquet to a new subdirectory of `out_dir` for the next to read."""
    base_dir = resolve_output_dir(spark, out_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
