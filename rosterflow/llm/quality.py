"""Quality filters with adaptive thresholds per language and source. Spark SQL only.

Each signal's distribution is stored as a DDSketch (Masson, Rim and Lee, 2019): counts in
logarithmic buckets. Sketches merge by adding their counts, so results are independent of
partitioning, and sketches from several loads can be stored and merged later.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.expressions import array_sum, let
from rosterflow.llm.tables import text_hash, text_or_empty, exclude_documents
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3

# Bounds of adjacent buckets differ by this factor, limiting a quantile's relative error to 1%.
_BUCKET_RATIO = 1.01 / 0.99
_SMALLEST_VALUE = 1e-6


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two counts.

    `min_spread` is a floor on the interquartile range, which can be zero: most clean texts have no symbols.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the signal for a row of `compute_text_counts`, or null if the text has no words."""
        return F.try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("mean_word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.03),
    QualitySignal("repeated_line_share", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeated_word_share", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for two fixed base rules and for outlier fences `spreads` IQRs beyond each group's quartiles."""

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_group_docs: int = 100


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, `source` and the signals' input counts for each row of `docs`.

    `n_words` and `word_chars` count words (split on ASCII whitespace) and their code points, and
    `n_symbols` counts the characters `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words covered by a repeated trigram.
    """
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        text_hash(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("symbols"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
    }
    count_cols = (expr.cast("long").alias(name) for name, expr in count_exprs.items())
    return tokenized.select("doc_id", "text_hash", "lang", "source", *count_cols)


def build_signal_sketches(counts: DataFrame) -> DataFrame:
    """Build sketches (`lang`, `source`, `signal`, `bucket`, `docs`) from the output of `compute_text_counts`.

    Two sets of sketches can be merged with a union.
    """
    signal_values = counts.select(
        "lang", "source", *(signal.value().alias(signal.name) for signal in SIGNALS)
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(_SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return (
        signal_values.unpivot(["lang", "source"], None, "signal", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("docs"))
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `fences` (`low` and `high` per signal) and their aggregation level, `basis`, per `lang` and `source`.

    Groups smaller than `min_group_docs` fall back to their language's merged sketch, then to the corpus sketch.
    """
    keys = ["basis", "lang", "source"]
    basis = (
        F.when(F.grouping("lang") == 1, "corpus")
        .when(F.grouping("source") == 1, "language")
        .otherwise("source")
    )
    levels = [
        ["signal", "bucket", *group] for group in (["lang", "source"], ["lang"], [])
    ]
    merged = sketches.groupingSets(levels, *levels[0]).agg(
        F.sum("docs").alias("docs"), basis.alias("basis")
    )

    window = Window.partitionBy(*keys, "signal")
    cdf = merged.withColumn(
        "share",
        F.sum("docs").over(window.orderBy("bucket")) / F.sum("docs").over(window),
    )
    fences = F.struct(
        *(
            _compute_iqr_fence(signal, rules.spreads).alias(signal.name)
            for signal in SIGNALS
        )
    )
    is_usable = (F.sum("docs") >= rules.min_group_docs * len(SIGNALS)) | (
        F.col("basis") == "corpus"
    )
    fitted = materialize(
        cdf.groupBy(*keys).agg(
            F.when(is_usable, F.struct(fences.alias("fences"), "basis")).alias("fit")
        )
    )

    language_fits = fitted.filter("basis = 'language'").selectExpr(
        "lang as language", "fit as wider"
    )
    corpus_fit = fitted.filter("basis = 'corpus'").select("fit").scalar()
    groups = fitted.filter("basis = 'source'").join(
        language_fits, F.col("lang").eqNullSafe(F.col("language"))
    )
    resolved = groups.withColumn("fit", F.coalesce("fit", "wider", corpus_fit))
    return resolved.select("lang", "source", "fit.*")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the output of `compute_text_counts` with `base_failed`, `broken_rules`, the fences' `basis` and `kept`.

    Texts are read once and never shuffled or truncated. A null or empty text has no words and fails
    the base rules. A null language or source forms its own group. Fences are inclusive. Duplicate rows
    are each counted and each get a result. Other columns are ignored, and empty input returns
    no rows.
    """
    counts = materialize(compute_text_counts(docs))
    group_key = F.struct("lang", "source").alias("group")
    thresholds = Lookup.of(
        compute_thresholds(build_signal_sketches(counts), rules).select(
            group_key, "fences", "basis"
        )
    )
    joined = lookup_join(
        counts.select("*", group_key),
        thresholds,
        ["group"],
        ["doc_id", "text_hash"],
        "left",
    )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    violations = (F.when(_is_outlier(signal), signal.name) for signal in SIGNALS)
    evaluated = joined.select(
        *counts.columns,
        ((F.col("n_words") < rules.min_words) | too_repetitive).alias("base_failed"),
        F.array_compact(F.array(*violations)).alias("broken_rules"),
        "basis",
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all columns."""
    return exclude_documents(docs, evaluate_quality(docs, rules).filter(~F.col("kept")))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting the position-suffixed n-grams makes duplicates adjacent."""

    def build_entry(start: Column) -> Column:
        return F.concat_ws(
            " ",
            *(words[start + offset] for offset in range(_WINDOW_WORDS)),
            start.cast("string"),
        )

    def select_duplicates(entries: Column, ngrams: Column) -> Column:
        return F.filter(
            entries,
            lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
        )

    def find_duplicate_starts(entries: Column) -> Column:
        ngrams = F.transform(
            entries, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
        )
        duplicates = let(
            ngrams, lambda bound_ngrams: select_duplicates(entries, bound_ngrams)
        )
        return F.sort_array(
            F.transform(
                duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
            )
        )

    def count_covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda pos, i: F.least(
                    F.lit(_WINDOW_WORDS), pos - F.get(starts, i - 1)
                ),
            )
        )

    entries = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_entry)
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        let(let(entries, find_duplicate_starts), count_covered),
    ).otherwise(0)


def _compute_iqr_fence(signal: QualitySignal, iqr_multiplier: float) -> Column:
    """Aggregate a group's buckets into `low` and `high` fences, using their cumulative `share` of documents."""

    def quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(
                (F.col("signal") == signal.name) & (F.col("share") >= probability),
                F.col("bucket"),
            )
        )
        return 2 * F.pow(F.lit(_BUCKET_RATIO), bucket) / (_BUCKET_RATIO + 1)

    q1, q3 = quantile(0.25), quantile(0.75)
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
    return F.struct(
        (q1 - margin if signal.two_sided else F.lit(0.0)).alias("low"),
        (q3 + margin).alias("high"),
    )


def _is_outlier(signal: QualitySignal) -> Column:
    fence = F.col("fences")[signal.name]
    return ~signal.value().between(fence["low"], fence["high"])
