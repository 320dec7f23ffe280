"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array for
each shard, and binary-searches it for every suffix of every benchmark item. The corpus is never shuffled.
The benchmark is split into blocks by size and broadcast; each block requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, compared exactly after lowercasing A-Z.
A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.expressions import array_sum, merged_spans
from rosterflow.llm.ragged import Ragged, concat_ranges, split_words
from rosterflow.llm.suffix_array import SuffixArray
from rosterflow.llm.tables import (
    document_key,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from rosterflow.llm.workers import Columns, iter_chunks, map_batches
from rosterflow.operators.frames import union_by_name

BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_FINDINGS_SCHEMA = "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>, longest_match long"


@dataclass(frozen=True)
class _Items:
    """A tokenized benchmark block. Each item ends with a sentinel whose id follows the last vocabulary id."""

    ids: pa.Array
    words: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, block: pa.Table) -> "_Items":
        words, vocabulary = split_words(block["text"].combine_chunks(), _SEPARATORS)
        terminated = Ragged.of_lengths(
            np.insert(words.values, words.offsets[1:], len(vocabulary)),
            words.lengths + 1,
        )
        return cls(block["item_id"].combine_chunks(), terminated, vocabulary)

    def query(self, shard_vocabulary: pa.Array) -> np.ndarray:
        """Map words to the shard's vocabulary ids, using -1 for the sentinel and out-of-vocabulary words."""
        shard_word_ids = (
            pc.index_in(self.vocabulary, value_set=shard_vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(shard_word_ids, -1)[self.words.values]

    def locate(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and word position at which each suffix starts."""
        item_indices = np.searchsorted(self.words.offsets, suffixes, "right") - 1
        return item_indices, suffixes - self.words.offsets[item_indices]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of `docs`, describing its overlap with `benchmark` (`item_id`, `text`).

    The output columns are `doc_id`, `text_hash`, `n_words`, `spans` (word ranges covered by matching windows),
    `n_hit` (their total length), `item_ids` (the matched items, sorted), `longest_match` (in words, among matches
    that start with a window) and `contaminated` (`n_hit` is positive and at least `min_hit_percent` of the words).

    Null or empty texts have no words and are never contaminated; long texts are searched in full. Items without
    words match nothing, a null `item_id` is treated as an empty string, and item ids are deduplicated.
    Duplicate documents each get a row, other columns are ignored, and either input may be empty.
    """
    texts = docs.select(document_key(text_hash()), text_or_empty().cast("binary"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_FINDINGS_SCHEMA}"
    findings, *other_findings = (
        map_batches(texts, partial(_find_matching_windows, block, window_words), schema)
        for block in _blocks(benchmark, block_bytes)
    )
    if other_findings:
        findings = _merge_block_findings(
            findings, union_by_name(*other_findings).filter(F.col("longest_match") > 0)
        )
    scored = findings.withColumn(
        "n_hit",
        array_sum(F.transform("spans", lambda span: span["end"] - span["start"])),
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    item_ids = F.sort_array(F.array_distinct("item_ids")).alias("item_ids")
    return scored.select(
        "key.*",
        "n_words",
        "spans",
        "n_hit",
        item_ids,
        "longest_match",
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    findings = find_contamination(docs, benchmark, window_words, min_hit_percent)
    return exclude_documents(docs, findings.filter("contaminated"))


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the longest exact corpus match for each item suffix, if it is at least `min_words` long.

    `item_id` and `item_position` identify the suffix; `length`, `doc_id` and `doc_position` describe the match.
    Lengths and positions are in words. Ties are broken by the lowest `doc_id`, then the earliest position.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"item_id string, item_position long, length long, doc_id {id_type}, doc_position long"
    blocks = _blocks(benchmark, block_bytes)
    per_shard = union_by_name(
        *(
            map_batches(
                texts, partial(_find_longest_in_block, block, min_words), schema
            )
            for block in blocks
        )
    )
    best_match = F.min(
        F.struct(-F.col("length"), "length", "doc_id", "doc_position")
    ).alias("best")
    per_suffix = per_shard.groupBy("item_id", "item_position").agg(best_match)
    return per_suffix.select(
        "item_id", "item_position", "best.length", "best.doc_id", "best.doc_position"
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(_Items.of(block.toArrow()))


def _merge_block_findings(
    first_findings: DataFrame, other_findings: DataFrame
) -> DataFrame:
    """Merge the other blocks' findings into the first block's. A document has at most one finding per block."""
    finding = F.struct("spans", "item_ids", "longest_match")
    joined = first_findings.join(
        other_findings.groupBy("key").agg(F.collect_set(finding).alias("all")),
        "key",
        "left",
    )
    return joined.withColumn(
        "all", F.array_append(F.coalesce("all", F.array()), finding)
    ).select(
        "key",
        "n_words",
        merged_spans(F.flatten("all.spans")).alias("spans"),
        F.flatten("all.item_ids").alias("item_ids"),
        F.array_max("all.longest_match").alias("longest_match"),
    )


def _find_matching_windows(
    block: Broadcast, window_words: int, keys: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    items: _Items = block.value
    window_lengths = np.minimum(items.words.lengths - 1, window_words)
    for chunk in iter_chunks(texts):
        words, vocabulary = split_words(texts[chunk], _SEPARATORS)
        index = SuffixArray(words)
        window_length_at = np.zeros(len(index.order), np.int64)
        longest_match = np.zeros(len(words), np.int64)
        doc_item_pairs = [np.empty(0, np.int64)]
        for length, suffixes, starts, counts in index.search(items.query(vocabulary)):
            item_indices, _ = items.locate(suffixes)
            is_hit = window_lengths[item_indices] <= length
            # Suffixes with a common prefix share a suffix array range, so deduplicate to process each range once.
            hit_starts, unique_idx, range_ids = np.unique(
                starts[is_hit], return_index=True, return_inverse=True
            )
            slots = Ragged.of_lengths(
                concat_ranges(hit_starts, counts[is_hit][unique_idx]),
                counts[is_hit][unique_idx],
            )
            doc_indices, _ = index.locate(slots.values)
            longest_match[doc_indices] = length
            is_window_end = window_lengths[item_indices[is_hit]] == length
            if is_window_end.any():
                window_ids = range_ids[is_window_end]
                window_length_at[
                    index.order[slots.take(np.unique(window_ids)).values]
                ] = length
                hit_docs = _group_distinct_by_row(
                    slots.owners() * len(words) + doc_indices, len(slots), len(words)
                ).take(window_ids)
                doc_item_pairs.append(
                    hit_docs.values * len(items.ids)
                    + item_indices[is_hit][is_window_end][hit_docs.owners()]
                )
        items_by_doc = _group_distinct_by_row(
            np.concatenate(doc_item_pairs), len(words), max(len(items.ids), 1)
        )
        item_ids = pa.ListArray.from_arrays(
            items_by_doc.offsets, items.ids.take(items_by_doc.values)
        )
        yield keys[chunk], words.lengths, _covered_spans(
            index.text, window_length_at
        ), item_ids, longest_match


def _group_distinct_by_row(pairs: np.ndarray, n_rows: int, n_values: int) -> Ragged:
    """Return the distinct values for each row, given pairs encoded as row * `n_values` + value."""
    rows, values = np.divmod(np.unique(pairs), n_values)
    return Ragged.of_lengths(values, np.bincount(rows, minlength=n_rows))


def _covered_spans(text: Ragged, window_length_at: np.ndarray) -> pa.Array:
    """Return each document's spans covered by windows, given the length of the window starting at each position."""
    positions = np.arange(len(window_length_at))
    is_covered = np.maximum.accumulate(positions + window_length_at) > positions
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    offsets = np.searchsorted(starts, text.offsets)
    doc_starts = np.repeat(text.starts, np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)


def _find_longest_in_block(
    block: Broadcast, min_words: int, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    items: _Items = block.value
    for chunk in iter_chunks(texts):
        id_order = pc.array_sort_indices(doc_ids[chunk], null_placement="at_start")
        words, vocabulary = split_words(texts[chunk].take(id_order), _SEPARATORS)
        index = SuffixArray(words)
        lengths, starts, counts = np.zeros((3, len(items.words.values)), np.int64)
        for length, suffixes, range_starts, range_counts in index.search(
            items.query(vocabulary)
        ):
            lengths[suffixes], starts[suffixes], counts[suffixes] = (
                length,
                range_starts,
                range_counts,
            )
        suffixes = np.flatnonzero(lengths >= max(min_words, 1))
        earliest_slots = [
            lo + index.order[lo : lo + n].argmin()
            for lo, n in zip(starts[suffixes], counts[suffixes])
        ]
        doc_indices, doc_positions = index.locate(np.array(earliest_slots, np.int64))
        item_indices, item_positions = items.locate(suffixes)
        matched_doc_ids = doc_ids[chunk].take(id_order).take(doc_indices)
        yield items.ids.take(item_indices), item_positions, lengths[
            suffixes
        ], matched_doc_ids, doc_positions
