"""SentencePiece decoding and sampling of distinct segmentations for subword regularization."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.gumbel_search import GumbelTopKSampler, log_inclusion
from rosterflow.llm.lattice import load_pieces
from rosterflow.llm.ragged import Ragged
from rosterflow.llm.tables import text_or_empty
from rosterflow.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_vocabulary
from rosterflow.llm.workers import Columns, iter_chunks, map_batches, prepare_workers

_CHUNK_BYTES = 1 << 19
_SAMPLE_SCHEMA = "sample int, ids array<int>, n_pieces long, log_prob double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    samples: int = 3,
    alpha: float = 0.3,
    seed: int = 0,
    key: str = "doc_id",
    model_file: str | None = None,
) -> DataFrame:
    """Draw `samples` segmentations of each full `text` without replacement, one per row. Requires no shuffle.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    `alpha`; a smaller `alpha` gives more diverse samples.
    The output columns are `key`, `sample` (zero-based, in sampling order), `ids`, `n_pieces`, `log_prob`,
    `log_inclusion` and `round_trip` (whether the ids decode to the original text). Weighting a
    document's rows by exp(`log_prob` - `log_inclusion`) gives unbiased estimates over all its segmentations.

    Sampling is deterministic given `seed`, the row's `key` and its text, so task retries and duplicate rows
    give the same result; a null key is treated like any other. A text with fewer than `samples` segmentations
    returns all of them, and a null or empty text returns one row with no ids. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("at least one sample must be drawn")
    seeds = F.xxhash64(F.lit(seed).cast("long"), key)
    inputs = docs.select(key, seeds, text_or_empty().cast("binary"))
    sample_fn = partial(
        _sample_batch,
        read_vocabulary(model_file, SENTENCEPIECE_MODEL_FILE),
        samples,
        alpha,
    )
    sampled = map_batches(
        inputs,
        sample_fn,
        f"key {inputs.schema[0].dataType.simpleString()}, {_SAMPLE_SCHEMA}",
    )
    return sampled.withColumnRenamed("key", key)


def decode_pieces(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode the `ids` column into `text`, replacing any existing column of that name.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 bytes become U+FFFD.
    """
    model = read_vocabulary(model_file, SENTENCEPIECE_MODEL_FILE)
    prepare_workers(df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        texts = load_pieces(model).decode(Ragged.of_lists(ids))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return df.withColumn("text", F.arrow_udf(decode, "string")(F.array_compact("ids")))


def _sample_batch(
    model: bytes,
    samples: int,
    alpha: float,
    keys: pa.Array,
    seeds: pa.Array,
    texts: pa.Array,
) -> Iterator[Columns]:
    pieces = load_pieces(model)
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        original_texts = texts[chunk].to_pylist()
        sampled, thresholds = GumbelTopKSampler(
            texts[chunk], seeds[chunk].to_numpy(), pieces, alpha, samples
        ).run()
        for sample_index, sample in enumerate(sampled):
            yield (
                keys[chunk].take(sample.texts),
                np.full(len(sample.texts), sample_index),
                sample.ids.to_lists(),
                sample.ids.lengths,
                sample.log_probs,
                log_inclusion(sample.log_probs, thresholds[sample.texts]),
                [
                    decoded == original_texts[i]
                    for i, decoded in zip(sample.texts, pieces.decode(sample.ids))
                ],
            )
