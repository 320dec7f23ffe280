"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and
are bit-sliced, with one bit per language in each slot, so the AND of an n-gram's slots is the bitmask
of all languages that contain it. The predicted language is the one with the highest n-gram hit rate,
after correcting for that filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.ragged import Ragged, splitmix64, find_runs
from rosterflow.llm.tables import hash_fraction, text_or_empty
from rosterflow.llm.workers import Columns, iter_chunks, map_batches, apply_text_udf
from rosterflow.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 20
_NUM_HASH_PROBES = 3
_CHUNK_BYTES = 1 << 18
_TRAINING_CHUNK_BYTES = 1 << 20

# Lookup table: row b holds the eight bits of byte b, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most frequent first. Each row of `planes` packs eight filters into 1 MiB."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams_by_lang: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build the filters from each language's n-gram hashes."""
        planes = np.zeros((-(-len(ngrams_by_lang) // 8), 1 << _SLOT_BITS), np.uint8)
        fp_rates = np.zeros(len(ngrams_by_lang))
        for lang_idx, hashes in enumerate(ngrams_by_lang.values()):
            slots = np.unique(np.concatenate(list(_bloom_filter_slots(hashes))))
            planes[lang_idx // 8, slots] |= 1 << lang_idx % 8
            fp_rates[lang_idx] = (len(slots) / planes.shape[1]) ** _NUM_HASH_PROBES
        return cls(tuple(ngrams_by_lang), planes, fp_rates)

    def predict(self, texts: pa.Array) -> Columns:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.planes), 8), np.int64)
        ngram_counts = np.zeros(len(texts), np.int64)
        for hashes, row_ids in _hash_ngrams(texts):
            slots, bin_offsets = list(_bloom_filter_slots(hashes)), row_ids << 8
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets | masks, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, plane_idx] += mask_counts @ _BYTE_TO_BITS
            ngram_counts += mask_counts.sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        scores = np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )
        best_idx = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(best_idx), scores.max(
            axis=1
        )


def fit_language_filters(
    train_df: DataFrame,
    docs_per_language: int = 10_000,
    max_ngrams: int = 100_000,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Fit filters on the `text` and `lang` columns, skipping rows with a null `lang` or no letters.

    Each language is trained on about `docs_per_language` rows, sampled by a hash of `doc_id` and text.
    Its filter keeps n-grams with a relative frequency of at least 1 / `max_ngrams`, which caps it at
    `max_ngrams` entries. An n-gram is excluded if its rate is below `min_relative_rate` times its rate
    in another language, which keeps quotations and mislabelled text out of the filters.
    """
    docs_df = train_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text"), "doc_id"
    )
    docs_df = docs_df.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        docs_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageFilters.of({})
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in doc_counts.items()
            for x in (lang, docs_per_language / n)
        )
    )
    sample_df = docs_df.filter(
        hash_fraction("doc_id", "text") < fractions[F.col("lang")]
    )

    partial_counts_df = map_batches(
        sample_df.select("lang", F.col("text").cast("binary")),
        _count,
        "lang string, gram long, n long",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = (
        counts_df.groupBy("lang")
        .agg(F.sum("n"))
        .agg(F.map_from_entries(F.collect_list(F.struct("*"))))
        .scalar()
    )
    rates_df = counts_df.withColumn("rate", F.col("n") / totals[F.col("lang")])
    frequent_ngrams = (
        rates_df.withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(
            F.col("rate")
            >= F.greatest(F.lit(1 / max_ngrams), min_relative_rate * F.col("top_rate"))
        )
        .select("lang", "gram")
        .toArrow()
    )
    ngrams_by_lang = {
        lang: frequent_ngrams["gram"]
        .filter(pc.equal(frequent_ngrams["lang"], lang))
        .to_numpy()
        for lang in doc_counts
    }
    return LanguageFilters.of(
        {lang: hashes for lang, hashes in ngrams_by_lang.items() if len(hashes)}
    )


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the corrected n-gram hit rate for that language over the full text.

    Reads only `text` and requires no shuffle. Text that is null or has no letters gets `und` and a score
    of 0, as does all text if `filters` has no languages. Ties go to the language with more training
    rows. Duplicate rows are preserved, and existing `lang_pred` and `score` columns are overwritten.
    """
    predictions_df = docs_df.withColumn(
        "lang_pred", _predict_language(docs_df.sparkSession, filters)
    )
    return predictions_df.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def drop_unknown_languages(
    docs_df: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text scores above `min_score` for a known language. The schema is unchanged.

    If `filters` has no languages, text can't be scored, so only rows with no letters are dropped.
    """
    if not filters.languages:
        return docs_df.filter(text_or_empty().rlike(r"\p{L}"))
    return docs_df.filter(
        _predict_language(docs_df.sparkSession, filters)["score"] > min_score
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    filters_bc = spark.sparkContext.broadcast(filters)
    schema = "lang string, score double"
    return apply_text_udf(
        spark,
        lambda texts: filters_bc.value.predict(texts),
        schema,
        text_or_empty(),
        _CHUNK_BYTES,
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    table = np.zeros(len(characters), np.uint32)
    table[is_letter] = np.strings.lower(characters[is_letter]).view("<u4")
    return table


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and their row indices for each n-gram length. Runs of non-letters collapse to one separator."""
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    code_points = _case_folding_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    rows = Ragged.of_lengths(code_points, [len(text) for text in padded])
    is_letter = code_points > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[rows.starts] = True
    code_points = code_points[keep_mask]
    row_ids = rows.owners()[keep_mask]
    hashes = splitmix64(code_points)
    yield hashes[code_points > 0].view(np.int64), row_ids[code_points > 0]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes[:-1] + code_points[offset:])
        is_same_row = row_ids[:-offset] == row_ids[offset:]
        yield hashes[is_same_row].view(np.int64), row_ids[offset:][is_same_row]


def _bloom_filter_slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    return (
        hashes >> probe * _SLOT_BITS & (1 << _SLOT_BITS) - 1
        for probe in range(_NUM_HASH_PROBES)
    )


def _count(langs: pa.Array, texts: pa.Array) -> Iterator[Columns]:
    for lang in langs.unique():
        lang_texts = texts.filter(pc.equal(langs, lang))
        for chunk in iter_chunks(lang_texts, _TRAINING_CHUNK_BYTES):
            for hashes, _ in _hash_ngrams(lang_texts[chunk]):
                hashes.sort()
                run_starts, counts = find_runs(hashes)
                yield pa.repeat(lang, len(counts)), hashes[run_starts], counts
