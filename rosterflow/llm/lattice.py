"""Segmentation lattice: all SentencePiece tokenizations of a set of words, with their probabilities."""

from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.ragged import Ragged, find_runs, sort_with_indices

# Log-probabilities and cumulative probabilities are stored as fixed-point integers. This makes sums
# exact, so a text's result doesn't depend on the other texts in its batch.
LOG_SCALE = 1 << 32
DRAW_BITS = 52

_SPACE = 0x20


class PieceTrie:
    """Byte-level trie of a model's vocabulary. The model must have byte fallback and leave text unnormalized.

    A unigram model's scores are log-probabilities. A BPE model only has merge ranks, so its
    probabilities are derived from Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            not processor.is_byte(int(self.byte_ids[0]))
            or processor.normalize(" ﬁ  A") != "▁▁ﬁ▁▁A"
        ):
            raise ValueError(
                "the model must have byte fallback, add a leading space and change nothing else"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_bytes = [
            (
                b""
                if any(check(piece_id) for check in special_checks)
                else piece.replace("▁", " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        self._index(piece_bytes)
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = Ragged.of_texts(pa.array(piece_bytes))
        self.log_probs = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(pieces))]
        )
        if np.all(self.log_probs == np.round(self.log_probs)):
            weights = 1 / np.arange(1, len(pieces) + 1)
            self.log_probs = np.log(weights / weights.sum())

    def _index(self, piece_bytes: list[bytes]) -> None:
        """Build the trie's transition and lookup tables. State 0 is the dead state and state 1 is the root."""
        prefixes = sorted(
            {piece[:end] for piece in piece_bytes for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        self.steps = np.zeros((len(states) + 1) << 8, np.min_scalar_type(len(states)))
        self.steps[
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = range(2, len(states) + 1)
        self.piece_at = np.full(len(states) + 1, -1, np.int32)
        self.piece_at[[states[piece] for piece in piece_bytes]] = range(
            len(piece_bytes)
        )
        self._is_joined = np.tile(np.arange(256) >> 6 == 2, 256)
        self._is_joined[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True

    def words(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Prepend a space to non-empty texts and split where no piece can span. Return word ids and distinct words."""
        text_bytes = Ragged.of_texts(texts)
        has_text = text_bytes.lengths > 0
        padded = np.insert(text_bytes.values, text_bytes.starts[has_text], _SPACE)
        is_start = np.ones(len(padded), bool)
        is_start[1:] = ~self._is_joined[padded[:-1].astype(np.uint16) << 8 | padded[1:]]
        word_ids, distinct_words = Ragged.of_lengths(
            padded, text_bytes.lengths + has_text
        ).cut(is_start)
        return word_ids, Ragged.of_texts(distinct_words)

    def decode(self, ids: Ragged) -> list[bytes]:
        """Decode each row of piece ids to bytes, skipping control and out-of-vocabulary ids."""
        is_unknown = (ids.values < 0) | (ids.values >= len(self.spellings))
        decoded = Ragged.of_texts(
            self.spellings.to_binary().take(pa.array(ids.values, mask=is_unknown))
        )
        return [
            text.tobytes().removeprefix(b" ")
            for text in Ragged(decoded.values, decoded.offsets[ids.offsets])
        ]


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> PieceTrie:
    """Load the vocabulary trie from a serialized model, cached across tasks in the same Python worker."""
    return PieceTrie(model)


class Lattice:
    """DAG with one node per byte of each word and one edge per piece starting there. All words terminate at `end`.

    The outgoing edges of node n are `first_edge[n]` up to `first_edge[n + 1]`. A path's probability is the
    product of its piece probabilities raised to `alpha`, normalized. `log_prob` is an edge's log-probability
    given its source node, so its sum over a prefix is the exact log mass of all completions. `bound` is the
    cumulative probability over a node's edges.
    """

    def __init__(self, words: Ragged, trie: PieceTrie, alpha: float) -> None:
        self.end = len(words.values)
        # Order nodes by the bytes left in their word, so every edge points to an earlier level.
        bytes_left, positions = sort_with_indices(
            np.repeat(words.offsets[1:], words.lengths) - np.arange(self.end)
        )
        node_ids = np.zeros(self.end + 1, np.int64)
        node_ids[positions] = np.arange(self.end)
        self.entry = node_ids[words.starts]
        node_ids[words.offsets] = self.end

        edges = _find_matching_pieces(words.values, positions, bytes_left, trie)
        self.first_edge = edges.offsets
        self.piece = edges.values
        self.source = edges.owners()
        self.length = trie.spellings.lengths[self.piece]
        self.target = node_ids[positions[self.source] + self.length]

        scores = alpha * trie.log_probs[self.piece]
        log_mass = np.zeros(self.end + 1)
        for start, stop in pairwise([*find_runs(bytes_left)[0].tolist(), self.end]):
            level = slice(self.first_edge[start], self.first_edge[stop])
            scores[level] += log_mass[self.target[level]]
            log_mass[start:stop] = np.maximum.reduceat(
                scores[level], self.first_edge[start:stop] - level.start
            )
            exp_scores = np.exp(scores[level] - log_mass[self.source[level]])
            log_mass[start:stop] += np.log(
                np.bincount(self.source[level] - start, exp_scores)
            )
        scores -= log_mass[self.source]
        self.log_prob = np.rint(scores * LOG_SCALE).astype(np.int64)

        probs = (np.exp(scores) * (1 << DRAW_BITS)).astype(np.uint64)
        cumulative_probs = np.cumsum(probs)
        self.bound = (
            cumulative_probs - (cumulative_probs - probs)[edges.starts][self.source]
        )
        self.bound[self.first_edge[1:] - 1] = 1 << DRAW_BITS

    def draw(self, nodes: np.ndarray, random_values: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node, given uniform random integers of `DRAW_BITS` bits."""
        edges = self.first_edge[nodes]
        pending = np.flatnonzero(random_values >= self.bound[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[random_values[pending] >= self.bound[edges[pending]]]
        return edges


def _find_matching_pieces(
    text: np.ndarray, positions: np.ndarray, bytes_left: np.ndarray, trie: PieceTrie
) -> Ragged:
    """Return the piece ids matching at each node, longest first. Out-of-vocabulary characters use byte fallback."""
    lead_bytes = text[positions]
    char_lengths = (
        1
        + (lead_bytes >= 0xC0).astype(np.uint8)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )
    needs_fallback = np.ones(len(text), bool)
    edge_counts = np.zeros(len(text), np.int64)
    nodes = np.arange(len(text))
    states = np.ones(len(text), np.int64)
    matches = []
    for length in count(1):
        states = trie.steps[states << 8 | text[positions[nodes] + (length - 1)]].astype(
            np.int64
        )
        piece_ids = trie.piece_at[states]
        hits = np.flatnonzero(piece_ids >= 0)
        matched_nodes = nodes[hits]
        matches.append((matched_nodes, piece_ids[hits]))
        edge_counts[matched_nodes] += 1
        needs_fallback[matched_nodes[char_lengths[matched_nodes] == length]] = False
        active = np.flatnonzero((states > 0) & (bytes_left[nodes] > length))
        if not len(active):
            break
        nodes, states = nodes[active], states[active]
    edge_counts += needs_fallback
    edges = Ragged.of_lengths(np.empty(edge_counts.sum(), np.int32), edge_counts)
    write_offsets = edges.starts.copy()
    for matched_nodes, piece_ids in reversed(matches):
        edges.values[write_offsets[matched_nodes]] = piece_ids
        write_offsets[matched_nodes] += 1
    edges.values[write_offsets[needs_fallback]] = trie.byte_ids[
        lead_bytes[needs_fallback]
    ]
    return edges
