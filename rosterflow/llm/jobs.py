"""Jobs that run the operators on full tables in a data directory, returning one row per document, page or chat."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.chat import format_chats, parse_windows
from rosterflow.llm.decontamination import find_contamination
from rosterflow.llm.identifiers import RULES
from rosterflow.llm.language import fit_language_filters, identify_languages
from rosterflow.llm.main_text import extract_main_text, fit_token_weights
from rosterflow.llm.minhash import MinHashLSH
from rosterflow.llm.near_duplicates import find_near_duplicate_groups
from rosterflow.llm.personal_data import find_personal_data
from rosterflow.llm.quality import evaluate_quality
from rosterflow.llm.sentence_pieces import sample_segmentations
from rosterflow.llm.sharding import assign_shards, with_shard
from rosterflow.llm.tables import read_benchmark, read_corpus, text_or_empty
from rosterflow.llm.token_files import read_token_files, write_token_files
from rosterflow.session import resolve_output_dir
from rosterflow.sources.tables import read_table


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more were added. `size` includes a separator."""
    text_bytes = text_or_empty().cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return with_shard(
        assign_shards(manifest, "doc_id", shards), "doc_id", shards + 1, "grown_shard"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language/source outlier thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", violations
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir), MinHashLSH(shingle_words=3, min_percent=85)
    )
    return groups.drop("text_hash")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with their inclusion scores."""
    return sample_segmentations(read_corpus(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters fitted on all but the `held_out` third of the corpus."""
    docs = read_corpus(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = docs.withColumn("held_out", fold.eqNullSafe(1))
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts for the four rules, a digest of those matches, and all its PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [rule.kind for rule in RULES]
    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the documents' token ids, then read back each document's offset, length and checksum."""
    path = resolve_output_dir(spark, out_dir, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then hash the turns and loss-target text parsed back from them.

    Partial SHA-256 digests can't be merged, so unlike formatting, this check collects each conversation into one row.
    """
    windows = format_chats(turns)
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    text_cols = F.array_join(lines, "").alias("turns"), F.array_join(
        "targets", ""
    ).alias("loss")
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(F.struct("part", "window", *text_cols))).alias(
                "pieces"
            ),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )
    loss_text = F.array_join("pieces.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on the pages that have article markup."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by 13-word benchmark windows and the benchmark items matched."""
    return find_contamination(
        read_corpus(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
