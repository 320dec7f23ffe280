"""Ragged arrays backed by flat NumPy arrays, and vectorized helpers shared by the operators."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row i is `values[offsets[i]:offsets[i + 1]]`, and the first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        """Split `values` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from Arrow strings. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from numeric Arrow lists. Nulls become empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, an integer array aligned with `values`."""
        return np.diff(np.insert(np.cumsum(weights), 0, 0)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at `indices`, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def spelled_with(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the row of `lookup_table` at that index."""
        expanded = lookup_table.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def cut(self, is_start: np.ndarray) -> tuple["Ragged", pa.Array]:
        """Split byte rows into tokens at `is_start`. Return each row's token ids and the token dictionary."""
        is_start = np.append(is_start, True)
        is_start[self.offsets] = True
        boundaries = np.flatnonzero(is_start)
        tokens = Ragged(self.values, boundaries).to_binary().dictionary_encode()
        return (
            Ragged(
                tokens.indices.to_numpy(), np.searchsorted(boundaries, self.offsets)
            ),
            tokens.dictionary,
        )

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values with the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative `keys` and return them with their original indices.

    Key and index are packed into one 64-bit integer when they fit, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal `keys`."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def split_words(texts: pa.Array, separators: bytes) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII `separators` and lowercase A-Z. Return each text's word ids and the vocabulary."""
    raw = Ragged.of_texts(texts)
    content = raw.values.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_bytes = np.frombuffer(content.lower().translate(None, separators), np.uint8)
    follows_separator = np.append(True, ~in_word)[:-1]
    offsets = raw.offsets - np.searchsorted(np.flatnonzero(~in_word), raw.offsets)
    return Ragged(word_bytes, offsets).cut(follows_separator[in_word])
