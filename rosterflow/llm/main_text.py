"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positive and tags negative, so the highest-scoring contiguous region has the most prose
and the least markup. A token's weight is the log-odds that its kind appears in the main text of labelled
pages. Weights are fitted separately for three zones: inside a page's landmark (its `article` or `main`
element), outside it, and on pages without a landmark.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.markup import LAYOUT_TAGS, LINKED_WORD, WORD, Page
from rosterflow.llm.tables import hash_fraction, text_or_empty
from rosterflow.llm.workers import CHUNK_BYTES, Columns, map_batches, apply_text_udf

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

_WORD_WEIGHT_BOUNDS = (0.01, 1.0)
_TAG_WEIGHT_BOUNDS = (-6.0, -0.001)

# Smoothing pseudocount per token kind; `_prior_share` gives the fraction that counts as main text.
_PRIOR_TOKENS = 10


@dataclass(frozen=True)
class TokenWeights:
    """Token counts from labelled pages, mapping (zone, token kind) to (main text count, total count)."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, zone: str, kind: str) -> float:
        """Return the smoothed log-odds of being main text, clamped positive for words and negative for tags."""
        main_count, total_count = self.counts.get((zone, kind), (0, 0))
        prob = (main_count + _PRIOR_TOKENS * _prior_share(zone, kind)) / (
            total_count + _PRIOR_TOKENS
        )
        min_weight, max_weight = (
            _WORD_WEIGHT_BOUNDS if kind in (WORD, LINKED_WORD) else _TAG_WEIGHT_BOUNDS
        )
        return min(max(math.log(prob / (1 - prob)), min_weight), max_weight)


def fit_token_weights(
    pages_df: DataFrame, label: str | None = None, sample_size: int = 5_000
) -> TokenWeights:
    """Fit token weights on the `html` column of a sample of about `sample_size` distinct pages.

    `label` names the column with the ground-truth main text, one block per line; rows where it is null
    are skipped. If omitted, only pages with a landmark are used, with its content as the label.
    """
    pages_df, label_col = (
        (pages_df.filter(F.col(label).isNotNull()), F.col(label))
        if label
        else (pages_df, F.lit(None))
    )
    train_df = pages_df.select(
        text_or_empty("html").cast("binary").alias("html"),
        label_col.cast("string").alias("truth"),
    )
    sample_df = train_df.filter(
        hash_fraction("html") * pages_df.count() < sample_size
    ).distinct()
    counts_df = map_batches(
        sample_df,
        _count_tokens,
        "zone string, kind string, in_main_text long, seen long",
    )
    # Safe to collect: there are only three zones and a fixed set of token kinds.
    totals = (
        counts_df.groupBy("zone", "kind")
        .agg(F.sum("in_main_text"), F.sum("seen"))
        .collect()
    )
    return TokenWeights(
        {
            (zone, kind): (main_count, total_count)
            for zone, kind, main_count, total_count in totals
        }
    )


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a `text` column with the blocks overlapping the highest-scoring region of the full `html`, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Pages that are null,
    empty or have no visible words produce an empty string. Ties go to the first region. Duplicate rows
    are preserved, an existing `text` column is overwritten, and no shuffle is required.
    """
    result_col = apply_text_udf(
        pages_df.sparkSession,
        partial(_extract_text_batch, weights),
        "text string",
        text_or_empty("html"),
        CHUNK_BYTES,
    )
    return pages_df.withColumn("text", result_col["text"])


def find_max_sum_region(scores: Iterable[float]) -> range:
    """Return the first maximum-sum contiguous range (Kadane's algorithm); empty if no score is positive."""
    best_region, best_sum = range(0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_region


def _prior_share(zone: str, kind: str) -> float:
    if zone != UNMARKED:
        return 0.9 if zone == INSIDE else 0.1
    return 0.1 if kind in LAYOUT_TAGS else {WORD: 0.75, "a": 0.3}.get(kind, 0.5)


def _assign_token_zones(page: Page) -> list[str]:
    landmark = page.landmark()
    if landmark is None:
        return [UNMARKED] * len(page.tokens)
    return [INSIDE if i in landmark else OUTSIDE for i in range(len(page.tokens))]


def _extract_text_batch(weights: TokenWeights, sources: pa.Array) -> Columns:
    get_weight = cache(lambda zone, kind: weights.weight(zone, kind))
    texts = []
    for source in sources.to_pylist():
        page = Page.parse(source.decode(errors="replace"))
        region = find_max_sum_region(
            token.count * get_weight(zone, token.kind)
            for zone, token in zip(_assign_token_zones(page), page.tokens)
        )
        block_ids = sorted({page.tokens[i].block for i in region} - {None})
        texts.append("\n".join(map(page.block_text, block_ids)))
    return (texts,)


def _find_labelled_region(page: Page, ground_truth: str) -> range:
    """Return the token range that best matches the lines of the ground-truth text."""
    lines = {" ".join(line.split()) for line in ground_truth.split("\n")}
    score_block = cache(
        lambda block_id: (
            0 if block_id is None else 1 if page.block_text(block_id) in lines else -1
        )
    )
    return find_max_sum_region(
        token.count * score_block(token.block) for token in page.tokens
    )


def _count_tokens(sources: pa.Array, truths: pa.Array) -> Iterator[Columns]:
    main_counts, total_counts = Counter(), Counter()
    for source, ground_truth in zip(sources.to_pylist(), truths.to_pylist()):
        page = Page.parse(source.decode(errors="replace"))
        region = (
            page.landmark()
            if ground_truth is None
            else _find_labelled_region(page, ground_truth)
        )
        if region is None:
            continue
        for i, (token_zone, token) in enumerate(
            zip(_assign_token_zones(page), page.tokens)
        ):
            for zone in {token_zone, UNMARKED}:
                total_counts[zone, token.kind] += token.count
                main_counts[zone, token.kind] += token.count * (i in region)
    if total_counts:
        yield tuple(
            zip(
                *(
                    (*feature, main_counts[feature], count)
                    for feature, count in total_counts.items()
                )
            )
        )
