"""Gumbel top-k sampling of lattice paths using A* search (Maddison et al., 2014; Kool et al., 2019).

A prefix's priority is its exact log-mass plus Gumbel noise, truncated at its parent's priority. This equals
the best perturbed score among its completions, so complete paths are popped from the agenda (the priority
queue) in the order of a sample without replacement. A prefix's best child inherits its priority and is popped
next, so the search proceeds depth-first to the end of the text and leaves unexplored branches on the agenda.

The search is vectorized across all texts in a chunk. Random numbers are hashes of a text's seed and a position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterflow.llm.lattice import DRAW_BITS, LOG_SCALE, Lattice, PieceTrie
from rosterflow.llm.ragged import Ragged, splitmix64, concat_ranges, find_runs

# Upper bound on Gumbel noise generated from `DRAW_BITS` random bits.
_MAX_NOISE = (DRAW_BITS + 2) * np.log(2)

# A prefix follows sample `parent` of its text up to byte `position`, then branches onto a different `edge`.
_PREFIX_DTYPE = np.dtype(
    [
        ("text", "i8"),
        ("priority", "f8"),
        ("parent", "i8"),
        ("position", "i8"),
        ("edge", "i8"),
    ]
)


@dataclass(frozen=True)
class PathSample:
    """The piece `ids` and log-probability of one sampled path for each of the `texts` not yet exhausted."""

    texts: np.ndarray
    ids: Ragged
    log_probs: np.ndarray


class GumbelTopKSampler:
    """Samples up to `k` distinct paths per text."""

    def __init__(
        self,
        texts: pa.Array,
        seeds: np.ndarray,
        pieces: PieceTrie,
        alpha: float,
        k: int,
    ) -> None:
        word_ids, words = pieces.words(texts)
        self._lattice = Lattice(words, pieces, alpha)
        self._word_nodes = self._lattice.entry[word_ids.values]
        self._word_texts = word_ids.owners()
        word_offsets = np.append(0, np.cumsum(words.lengths[word_ids.values]))
        self._word_starts = word_offsets[:-1]
        self._offsets = word_offsets[word_ids.offsets]
        self._seeds, self._k = splitmix64(seeds), k
        # The edge that each sample takes at each byte position, or -1 inside a piece.
        self._taken = np.full((k, word_offsets[-1]), -1, np.int32)
        self._agenda = np.zeros(len(texts), _PREFIX_DTYPE)
        self._agenda["text"], self._agenda["position"] = (
            np.arange(len(texts)),
            self._offsets[:-1],
        )
        self._agenda["priority"] = _gumbel(self._seeds)

    def run(self) -> tuple[list[PathSample], np.ndarray]:
        """Return the samples in draw order and each text's highest unsampled priority (-inf if no paths remain)."""
        samples = [self._next_sample(sample_index) for sample_index in range(self._k)]
        return samples, self._priority_at(0)

    def _next_sample(self, sample_index: int) -> PathSample:
        heads, _ = find_runs(self._agenda["text"])
        popped, self._agenda = self._agenda[heads], np.delete(self._agenda, heads)
        rng_streams = splitmix64(
            self._seeds + np.uint64(sample_index + 1)
        ) - self._offsets[:-1].astype(np.uint64)
        sampling_starts = self._dive(sample_index, popped, rng_streams)

        positions = np.flatnonzero(self._taken[sample_index] >= 0)
        path = Ragged(
            self._taken[sample_index, positions],
            np.searchsorted(positions, self._offsets),
        )
        cum_log_probs = np.append(0, np.cumsum(self._lattice.log_prob[path.values]))
        parent_priorities = np.zeros(len(path))
        parent_priorities[popped["text"]] = popped["priority"]

        def expand(start_steps: np.ndarray, end_steps: np.ndarray) -> None:
            counts = np.maximum(end_steps - start_steps, 0)
            steps = concat_ranges(start_steps, counts)
            text_ids = np.repeat(np.arange(len(path)), counts)
            log_masses = cum_log_probs[steps] - cum_log_probs[path.starts[text_ids]]
            self._add_turns(
                sample_index,
                text_ids,
                positions[steps],
                path.values[steps],
                log_masses,
                parent_priorities,
                rng_streams,
            )

        # The first branches set a priority threshold. Prune later steps whose mass is too low for any noise to exceed it.
        start = np.searchsorted(positions, sampling_starts)
        end = path.offsets[1:]
        split = np.minimum(start + 4 * self._k, end)
        expand(start, split)
        max_cost = (
            _MAX_NOISE - self._priority_at(self._k - sample_index - 1)
        ) * LOG_SCALE
        expand(
            split,
            np.minimum(
                np.searchsorted(
                    -cum_log_probs, max_cost - cum_log_probs[path.starts], "right"
                ),
                end,
            ),
        )

        ids = Ragged(
            self._lattice.piece[path.values],
            np.append(path.starts[popped["text"]], len(positions)),
        )
        return PathSample(
            popped["text"], ids, np.diff(cum_log_probs[ids.offsets]) / LOG_SCALE
        )

    def _dive(
        self, sample_index: int, prefixes: np.ndarray, rng_streams: np.ndarray
    ) -> np.ndarray:
        """Complete each prefix by sampling edges by probability. Return the position where sampling began per text."""
        lattice = self._lattice
        taken_edges = self._taken[sample_index]
        text_ids = prefixes["text"]
        positions = prefixes["position"]
        nodes = np.full(len(prefixes), lattice.end)
        if sample_index:
            lengths = positions - self._offsets[text_ids]
            prefix_positions = concat_ranges(self._offsets[text_ids], lengths)
            taken_edges[prefix_positions] = self._taken[
                np.repeat(prefixes["parent"], lengths), prefix_positions
            ]
            taken_edges[positions] = prefixes["edge"]
            nodes = lattice.target[prefixes["edge"]]
            positions = positions + lattice.length[prefixes["edge"]]
        sampling_starts = self._offsets[1:].copy()
        sampling_starts[text_ids] = positions

        # Pieces never cross word boundaries, so sample the rest of the current word and all later words in parallel.
        needs_sampling = self._word_starts >= sampling_starts[self._word_texts]
        nodes = np.append(
            nodes, np.where(needs_sampling, self._word_nodes, lattice.end)
        )
        positions = np.append(positions, self._word_starts)
        rng_streams = rng_streams[np.append(text_ids, self._word_texts)]
        while len(active := np.flatnonzero(nodes != lattice.end)):
            nodes = nodes[active]
            positions = positions[active]
            rng_streams = rng_streams[active]
            edges = lattice.draw(
                nodes, _uniform(rng_streams + positions.view(np.uint64))
            )
            taken_edges[positions] = edges
            nodes = lattice.target[edges]
            positions = positions + lattice.length[edges]
        return sampling_starts

    def _add_turns(
        self,
        sample_index: int,
        text_ids: np.ndarray,
        positions: np.ndarray,
        taken_edges: np.ndarray,
        log_masses: np.ndarray,
        parent_priorities: np.ndarray,
        rng_streams: np.ndarray,
    ) -> None:
        """Push the alternative edges at the given steps onto the agenda, then prune entries that can't be popped."""
        lattice = self._lattice
        capacity = self._k - sample_index
        first_edges = lattice.first_edge[lattice.source[taken_edges]]
        out_degrees = lattice.first_edge[lattice.source[taken_edges] + 1] - first_edges
        edges = concat_ranges(first_edges, out_degrees)
        steps = np.repeat(np.arange(len(taken_edges)), out_degrees)
        counters = splitmix64(rng_streams[text_ids] + positions.view(np.uint64))
        noise = _gumbel(counters[steps] + (edges - first_edges[steps]).view(np.uint64))
        perturbed = (log_masses[steps] + lattice.log_prob[edges]) / LOG_SCALE + noise
        candidates = np.flatnonzero(
            (edges != taken_edges[steps])
            & (perturbed > self._priority_at(capacity - 1)[text_ids[steps]])
        )

        branches = np.zeros(len(candidates), _PREFIX_DTYPE)
        branches["text"], branches["position"] = (
            text_ids[steps[candidates]],
            positions[steps[candidates]],
        )
        branches["parent"], branches["edge"] = sample_index, edges[candidates]
        branches["priority"] = -np.logaddexp(
            -parent_priorities[branches["text"]], -perturbed[candidates]
        )
        agenda = np.append(self._agenda, branches)
        agenda = agenda[np.lexsort((-agenda["priority"], agenda["text"]))]
        starts, sizes = find_runs(agenda["text"])
        self._agenda = agenda[concat_ranges(starts, np.minimum(sizes, capacity))]

    def _priority_at(self, rank: int) -> np.ndarray:
        """Return the priority at `rank` in each text's agenda, or -inf if it has too few entries."""
        starts, sizes = find_runs(self._agenda["text"])
        entries = self._agenda[starts[sizes > rank] + rank]
        priorities = np.full(len(self._seeds), -np.inf)
        priorities[entries["text"]] = entries["priority"]
        return priorities


def log_inclusion(log_probs: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the log-probability that a path's perturbed score exceeds the highest unsampled score."""
    margins = log_probs - thresholds
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30))))
    )


def _uniform(counters: np.ndarray) -> np.ndarray:
    return splitmix64(counters) >> np.uint64(64 - DRAW_BITS)


def _gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log((_uniform(counters) + 0.5) / (1 << DRAW_BITS)))
