"""Shingling, MinHash signatures and odd sketches for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by two
documents cancel in the XOR of their sketches, so its population count measures only their
differences. The estimate is more precise for more similar documents.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from rosterflow.llm.ragged import (
    Ragged,
    splitmix64,
    concat_ranges,
    find_runs,
    split_words,
)

_WHITE_SPACE = b" \t\n\v\f\r"
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHashLSH:
    """Detects near-duplicates: documents whose word shingle sets have a Jaccard similarity of at least `min_percent`.

    The LSH bands and the sketch distance limit are derived so that each has a false negative rate below
    `miss_chance` for pairs exactly at the threshold. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    samples: int = 320
    sketch_words: int = 8
    miss_chance: float = 1e-6

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the longest bands that the signature length allows."""
        for rows_per_band in range(self.samples, 0, -1):
            match_prob = (self.min_percent / 100) ** rows_per_band
            num_bands = next(
                (
                    n
                    for n in range(1, self.samples // rows_per_band + 1)
                    if (1 - match_prob) ** n < self.miss_chance
                ),
                0,
            )
            if num_bands:
                return num_bands, rows_per_band
        raise ValueError("this threshold needs more samples")

    @cached_property
    def max_distance(self) -> int:
        """The Hamming distance limit for sketches of near-duplicates, computed from the exact distribution."""
        num_bits = 64 * self.sketch_words
        fill_ratio = np.arange(num_bits + 1) / num_bits

        def apply_bit_flip(distance_probs: np.ndarray) -> np.ndarray:
            return np.roll(distance_probs * fill_ratio, -1) + np.roll(
                distance_probs * (1 - fill_ratio), 1
            )

        distance_probs, match_prob = np.eye(1, num_bits + 1)[0], self.min_percent / 100
        for _ in range(self.samples):
            distance_probs = match_prob * distance_probs + (
                1 - match_prob
            ) * apply_bit_flip(apply_bit_flip(distance_probs))
        return int(np.searchsorted(np.cumsum(distance_probs), 1 - self.miss_chance))

    def estimate(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        num_bits = 64 * self.sketch_words
        if 2 * distance >= num_bits:
            return 0.0
        return max(
            0.0,
            1 + num_bits / (4 * self.samples) * math.log(1 - 2 * distance / num_bits),
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        words, vocabulary = split_words(texts, _WHITE_SPACE)
        vocab_bytes = Ragged.of_texts(vocabulary)
        byte_positions = concat_ranges(
            np.zeros(len(vocab_bytes), np.int64), vocab_bytes.lengths
        )
        word_hashes = vocab_bytes.sums(
            splitmix64(byte_positions << 8 | vocab_bytes.values)
        )[words.values]

        # Zero-pad each text so that shingles don't cross text boundaries and a short text still fills one shingle.
        padding = self.shingle_words - 1
        starts = words.starts + padding * np.arange(len(words))
        padded = np.zeros(len(word_hashes) + padding * len(words), np.uint64)
        padded[concat_ranges(starts, words.lengths)] = word_hashes
        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = splitmix64(shingles[:-1]) + padded[offset:]
        counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
        sorted_hashes = (
            np.sort(shingles[start : start + n])
            for start, n in zip(starts.tolist(), counts.tolist())
        )
        return [hashes[find_runs(hashes)[0]] for hashes in sorted_hashes]

    def summarize(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's LSH band hashes and its odd sketch, packed into 64-bit words."""
        seeds = np.arange(self.samples, dtype=np.uint64)
        multipliers = splitmix64(seeds).astype(np.uint32) | np.uint32(1)
        signatures = np.full((len(shingle_sets), self.samples), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            keys = shingles.astype(np.uint32)[:, None] | np.uint32(1)
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    (keys[start : start + _SHINGLES_PER_STEP] * multipliers).min(
                        axis=0
                    ),
                    out=signature,
                )
        hashes = splitmix64(seeds << np.uint64(32) | signatures)

        num_bands, rows_per_band = self.banding
        buckets = (
            hashes[:, : num_bands * rows_per_band]
            .reshape(len(shingle_sets), num_bands, rows_per_band)
            .sum(axis=2)
        )
        num_bits = 64 * self.sketch_words
        bit_indices = np.arange(len(shingle_sets))[:, None] * num_bits + (
            hashes % np.uint64(num_bits)
        ).astype(np.int64)
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(shingle_sets) * num_bits) % 2
            == 1
        )
        return buckets.view(np.int64), np.packbits(parities).view(np.uint64).reshape(
            len(shingle_sets), self.sketch_words
        )

    def may_be_linked(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs, whose sketches are within `max_distance` of each other."""
        return (
            np.bitwise_count(left_sketches ^ right_sketches).sum(axis=-1)
            <= self.max_distance
        )

    def is_linked(self, left_shingles: np.ndarray, right_shingles: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two full, non-empty shingle sets meets the threshold."""
        merged = np.concatenate([left_shingles, right_shingles])
        merged.sort()
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )

    def prefix(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the rarest shingles for prefix filtering, enough that near-duplicates' prefixes always overlap."""
        min_overlap = -(-self.min_percent * len(shingles) // 100)
        return shingles[
            np.argsort(frequencies, kind="stable")[: len(shingles) - min_overlap + 1]
        ]
