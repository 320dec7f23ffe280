"""Word-level suffix array for one shard of documents."""

from collections.abc import Iterator

import numpy as np

from rosterflow.llm.ragged import Ragged, find_runs, sort_with_indices


class SuffixArray:
    """Suffix array over `text`. `order` holds the suffixes' start positions in lexicographic order.

    Each document ends with a unique sentinel, so matches never cross document boundaries.
    """

    def __init__(self, documents: Ragged) -> None:
        sentinels = documents.values.max(initial=0) + 1 + np.arange(len(documents))
        symbols = np.insert(
            documents.values.astype(np.int64), documents.offsets[1:], sentinels
        )
        self.text = Ragged.of_lengths(symbols, documents.lengths + 1)
        self.order = _sort_suffixes(symbols)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and word offset of the suffixes at the given indices of `order`."""
        positions = self.order[indices]
        doc_indices = np.searchsorted(self.text.offsets, positions, "right") - 1
        return doc_indices, positions - self.text.offsets[doc_indices]

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search all suffixes of `query` at once. It must end with a negative symbol, which never matches.

        For each match length 1, 2, ..., yields the length, the query suffixes that still match, the index
        in `order` of their first occurrence, and their occurrence counts. The last length at which a
        suffix appears is its longest match.
        """
        suffixes = np.flatnonzero(query >= 0)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = query[suffixes + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            found = low < high
            suffixes = suffixes[found]
            low = low[found]
            high = high[found]
            length += 1
            yield length, suffixes, low, high - low

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_less = self.text.values[self.order[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, 2007). Each pass sorts only those still tied."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = np.empty_like(order)
    keys, prefix_length = symbols, 1
    while len(tied):
        keys, sort_indices = sort_with_indices(keys)
        positions = order[tied] = order[tied][sort_indices]
        run_starts, run_lengths = find_runs(keys)
        rank[positions] = np.repeat(tied[run_starts], run_lengths)
        still_tied = np.repeat(run_lengths > 1, run_lengths)
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = rank[positions] * len(symbols) + rank[positions + prefix_length]
        prefix_length *= 2
    return order
