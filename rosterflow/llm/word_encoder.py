"""Tokenization with the `tokenizers` library, using a per-word cache to avoid re-encoding repeated words."""

import json
import os
import string
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterflow.llm.ragged import Ragged

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_TEXT = 100


class WordEncoder:
    """Caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so text can be
    split at those boundaries and each word looked up in the cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        # Each task has one core, so the tokenizer's threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._is_plain = _is_plain_byte_level(config)
        if self._is_plain:
            self._cuts = _build_safe_split_table(config)
            self._token_bytes = _token_bytes(config)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        text_bytes = Ragged.of_texts(texts)
        if not self._is_plain:
            return self._encode_whole(text_bytes)
        is_word_start = np.zeros(len(text_bytes.values), bool)
        is_word_start[1:] = self._may_cut(text_bytes.values[:-1], text_bytes.values[1:])
        word_indices, distinct_words = text_bytes.cut(is_word_start)
        words = distinct_words.to_numpy(zero_copy_only=False)
        encodings = pa.array(list(map(self._known.get, words)), pa.large_binary())
        if encodings.null_count:
            uncached_words = distinct_words.filter(encodings.is_null())
            new_encodings = self._spell(Ragged.of_texts(uncached_words))
            encodings = pc.replace_with_mask(
                encodings, encodings.is_null(), new_encodings
            )
            self._remember(uncached_words, new_encodings)
        packed = Ragged.of_texts(encodings)
        return word_indices.spelled_with(
            Ragged(packed.values.view(np.int32), packed.offsets // 4)
        )

    def _may_cut(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        return self._cuts[left_bytes.astype(np.uint16) << 8 | right_bytes]

    def _encode_whole(self, texts: Ragged) -> Ragged:
        decoded = [text.tobytes().decode() for text in texts]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))

    def _spell(self, words: Ragged) -> pa.Array:
        """Return the token ids of each word as packed 32-bit integers.

        The tokenizer is much faster on continuous text, so words are concatenated wherever their boundary
        is a safe split point. The tokens' byte lengths are then used to recover the word boundaries.
        """
        boundaries = words.offsets[1:-1]
        can_concat = self._may_cut(
            words.values[boundaries - 1], words.values[boundaries]
        )
        can_concat[::_WORDS_PER_TEXT] = False
        ids = self._encode_whole(
            Ragged(words.values, np.r_[0, boundaries[~can_concat], len(words.values)])
        ).values
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), words.offsets, "right"
        )
        return Ragged(ids.view(np.uint8), 4 * token_offsets).to_binary()

    def _remember(self, words: pa.Array, encodings: pa.Array) -> None:
        """Cache the encodings of short words. A full cache evicts its newest entries, as frequent words appear early."""
        is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
        self._known.update(
            zip(
                *(
                    array.filter(is_short).to_numpy(zero_copy_only=False)
                    for array in (words, encodings)
                )
            )
        )
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 2 // 3))


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    """Return the encoder for a tokenizer file's contents, cached across the tasks of a Python worker."""
    return WordEncoder(definition)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex and its tokens cover exactly the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that can be split without changing the token ids."""
    can_split = np.zeros((256, 256), bool)
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    # The last byte of a multi-byte character is also safe, unless a whitespace character ends in that byte.
    last_bytes = set(range(0x80, 0xC0)) - {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    can_split[
        np.ix_(
            [*alphanumeric, *string.punctuation.encode(), *last_bytes], list(b" \t\r\n")
        )
    ] = True
    can_split[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    for token in config["added_tokens"]:
        for left_byte, right_byte in pairwise(token["content"].encode()):
            can_split[left_byte, right_byte] = False
    return can_split.ravel()
