"""Re-Pair compression (Larsson and Moffat, 2000) of a shard's token ids."""

from dataclasses import dataclass

import numpy as np

from rosterflow.llm.ragged import Ragged, concat_ranges, find_runs, sort_with_indices


@dataclass(frozen=True)
class Grammar:
    """Documents encoded as rows of symbols. Terminal s is token id `terminals[s]`; higher symbols are pairs in `rules`.

    `lengths` holds the number of token ids that each symbol expands to. Rules never cross document boundaries.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    documents: Ragged

    @classmethod
    def compress(cls, documents: Ragged, min_count: int) -> "Grammar":
        """Replace adjacent pairs with new symbols, most frequent first, while any pair occurs `min_count` times.

        Each pass replaces many pairs: every occurrence that is more frequent than its two overlapping neighbors.
        Pair counts never increase, so a pass only checks frequent pairs and those adjacent to a new symbol.
        """
        is_used = np.bincount(documents.values) > 0
        symbols = (np.cumsum(is_used) - 1)[documents.values]
        terminals = np.flatnonzero(is_used)
        lengths = np.ones(len(terminals), np.int64)
        rules = [np.empty((0, 2), np.int64)]

        # Doubly linked list of the remaining positions. Both ends of every document point to `sentinel`.
        sentinel = len(symbols)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos = np.arange(-1, sentinel)
        next_pos[documents.offsets - 1], prev_pos[documents.offsets] = (
            sentinel,
            sentinel,
        )
        is_live = np.ones(sentinel, bool)
        is_candidate = next_pos != sentinel
        while True:
            left_pos = np.flatnonzero(is_candidate[:sentinel])
            right_pos = next_pos[left_pos]
            pair_ids, pairs, counts = _factorize(
                symbols[left_pos] * len(lengths) + symbols[right_pos]
            )
            is_candidate[left_pos] = is_frequent = (counts >= min_count)[pair_ids]
            frequent = np.flatnonzero(is_frequent)
            left_pos = left_pos[frequent]
            right_pos = right_pos[frequent]
            pair_ids = pair_ids[frequent]
            selected = _select_non_overlapping(
                right_pos[:-1] == left_pos[1:], _rank_by_frequency(counts)[pair_ids]
            )
            needs_rule = np.bincount(pair_ids[selected], minlength=len(pairs)) > 1
            if not needs_rule.any():
                break
            selected = selected[needs_rule[pair_ids[selected]]]
            left_pos = left_pos[selected]
            right_pos = right_pos[selected]
            symbols[left_pos] = (
                len(lengths) + (np.cumsum(needs_rule) - 1)[pair_ids[selected]]
            )
            rules.append(np.column_stack(np.divmod(pairs[needs_rule], len(lengths))))
            lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))
            next_pos[left_pos] = successors = next_pos[right_pos]
            prev_pos[successors] = left_pos
            is_live[right_pos] = is_candidate[right_pos] = False
            is_candidate[left_pos] = successors != sentinel
            is_candidate[prev_pos[left_pos]] = True
        compressed_docs = Ragged.of_lengths(symbols[is_live], documents.sums(is_live))
        return cls(terminals, np.concatenate(rules), lengths, compressed_docs)

    def expand(self) -> Ragged:
        """Decompress every document to its token ids, expanding each used symbol only once."""
        is_used = np.bincount(self.documents.values, minlength=len(self.lengths)) > 0
        expansions = self._ids(np.flatnonzero(is_used), 0, self.lengths[is_used].sum())
        return self.documents.spelled_with(
            Ragged.of_lengths(expansions, self.lengths * is_used)
        )

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in [`start`, `stop`), expanding only the rules that overlap that range."""
        return self._ids(self.documents.values, start, stop)

    def _ids(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        lengths = self.lengths[symbols]
        positions = np.cumsum(lengths) - lengths - start
        ids = np.empty(max(min(stop, lengths.sum()) - start, 0), np.int32)
        while len(symbols):
            overlaps_range = (positions < len(ids)) & (
                positions + self.lengths[symbols] > 0
            )
            is_rule = symbols >= len(self.terminals)
            terminal_mask = overlaps_range & ~is_rule
            rule_mask = overlaps_range & is_rule
            ids[positions[terminal_mask]] = self.terminals[symbols[terminal_mask]]
            left, right = self.rules[symbols[rule_mask] - len(self.terminals)].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[rule_mask], positions[rule_mask] + self.lengths[left]]
            )
        return ids


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's index into the distinct keys, the distinct keys, and their counts."""
    keys, order = sort_with_indices(keys)
    run_starts, counts = find_runs(keys)
    codes = np.empty_like(order)
    codes[order] = np.repeat(np.arange(len(counts)), counts)
    return codes, keys[run_starts], counts


def _rank_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return unique ranks that increase with count. Hashing ties lets a repeated passage merge throughout in one pass."""
    tiebreakers = np.arange(len(counts)) * 0x9E3779B1 & 0xFFFFFFFF
    return counts << 32 | tiebreakers


def _select_non_overlapping(
    overlaps_next: np.ndarray, priority: np.ndarray
) -> np.ndarray:
    """Select occurrences that outrank their overlapping neighbors, skipping every other one in a run of one symbol."""
    tied_indices = np.flatnonzero(overlaps_next & (priority[:-1] == priority[1:])) + 1
    run_starts, run_lengths = find_runs(tied_indices - np.arange(len(tied_indices)))
    priority[
        tied_indices[concat_ranges(np.zeros_like(run_starts), run_lengths) % 2 == 0]
    ] = 0
    is_selected = np.ones(len(priority), bool)
    is_selected[:-1] &= ~overlaps_next | (priority[:-1] > priority[1:])
    is_selected[1:] &= ~overlaps_next | (priority[1:] > priority[:-1])
    return np.flatnonzero(is_selected)
