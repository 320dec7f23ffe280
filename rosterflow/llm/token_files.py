"""Random-access storage for token ids, compressed with one Re-Pair grammar per shard.

The files are Parquet, sorted by ascending `doc_id`, with one row per shard of a few megabytes of text:

- `part`, `part_start`, `n_tokens`: the file number, the shard's token offset in that file, and its token count.
- `doc_ids`, `doc_symbols`: the shard's document ids, and each document's symbol count in `sequence`.
- `terminals`: the token id of each terminal symbol. Terminals are numbered first.
- `rules`: the left and right child of each nonterminal symbol.
- `lengths`: each symbol's expanded length in tokens, so that readers can skip it without expanding it.
- `sequence`: the concatenated symbols of all documents.

The last four are arrays of little-endian unsigned integers: `symbol_bytes` wide for `rules` and
`sequence`, and four bytes wide for the others.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.grammar import Grammar
from rosterflow.llm.ragged import Ragged
from rosterflow.llm.tables import text_hash, text_or_empty
from rosterflow.llm.vocabularies import BYTE_BPE_FILE, read_vocabulary
from rosterflow.llm.word_encoder import word_encoder
from rosterflow.llm.workers import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_batches,
    map_partitions,
)

_SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_symbols array<int>, symbol_bytes int, "
    "terminals binary, rules binary, lengths binary, sequence binary"
)
_GRAMMAR_COLUMNS = (
    "doc_symbols",
    "symbol_bytes",
    "terminals",
    "rules",
    "lengths",
    "sequence",
)

# Keep row groups small: rows are large, and a reader holds a whole row group in memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    min_pair_count: int = 4,
    shard_bytes: int = CHUNK_BYTES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids to a new directory at `path`.

    A symbol pair becomes a rule if it occurs at least `min_pair_count` times in a shard; for rarer pairs,
    the rule costs more space than it saves. Null or empty text encodes to just `end_id`, and long texts
    are never split or truncated. Null `doc_id`s sort first, and rows with a duplicate `doc_id` are all
    written, ordered by text hash. Other columns are ignored. Empty input produces files with no shards.
    """
    sort_cols = ["doc_id", "text_hash"]
    text = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    prepared_docs = docs.select(F.col("doc_id").cast("long"), text_hash(), text)
    sorted_docs = prepared_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    compress = partial(
        _compress_shards,
        read_vocabulary(tokenizer_file, BYTE_BPE_FILE),
        end_id,
        min_pair_count,
        shard_bytes,
    )
    shards = map_partitions(
        sorted_docs.select(F.spark_partition_id(), "doc_id", "text"),
        compress,
        _SHARD_SCHEMA,
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` (little-endian uint32)."""
    shards = _read_shards_with_offsets(spark, path).select(
        "doc_ids", "start", F.struct(*_GRAMMAR_COLUMNS)
    )
    return map_batches(
        shards, _decompress_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets [`start`, `stop`), as one row of `start` and `ids` per overlapping shard."""
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    shards = (
        _read_shards_with_offsets(spark, path)
        .filter(overlaps)
        .select("start", F.struct(*_GRAMMAR_COLUMNS))
    )

    def extract_range(origins: pa.Array, grammars: pa.Array) -> Iterator[Columns]:
        for shard_offset, serialized in zip(origins.to_pylist(), grammars):
            slice_start = max(start, shard_offset)
            yield [slice_start], [
                _deserialize_grammar(serialized).ids_between(
                    slice_start - shard_offset, stop - shard_offset
                )
            ]

    return map_batches(shards, extract_range, "start long, ids array<int>")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # One row per file, so the unpartitioned window and the broadcast are bounded by the writer's partition count.
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("origin"),
    )
    return shards.join(F.broadcast(part_offsets), "part").withColumn(
        "start", F.col("origin") + F.col("part_start")
    )


def _compress_shards(
    definition: bytes,
    end_id: int,
    min_pair_count: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    part_start = 0
    for partition_ids, doc_ids, texts in (batch.columns for batch in batches):
        for chunk in iter_chunks(texts, shard_bytes):
            ids = word_encoder(definition).encode(texts[chunk])
            ids_with_eos = Ragged.of_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
            grammar = _serialize_grammar(Grammar.compress(ids_with_eos, min_pair_count))
            shard = (
                partition_ids[0].as_py(),
                part_start,
                len(ids_with_eos.values),
                doc_ids[chunk].to_pylist(),
                *grammar,
            )
            yield tuple([value] for value in shard)
            part_start += len(ids_with_eos.values)


def _decompress_shards(
    doc_ids: pa.Array, origins: pa.Array, grammars: pa.Array
) -> Iterator[Columns]:
    for shard_doc_ids, shard_offset, serialized in zip(
        doc_ids, origins.to_pylist(), grammars
    ):
        ids = _deserialize_grammar(serialized).expand()
        packed = Ragged(ids.values.astype("<u4").view(np.uint8), 4 * ids.offsets)
        yield shard_doc_ids.values, shard_offset + ids.starts, ids.lengths, packed.to_binary()


def _serialize_grammar(grammar: Grammar) -> tuple:
    width = 2 if len(grammar.lengths) <= 1 << 16 else 4
    arrays = (
        (grammar.terminals, 4),
        (grammar.rules, width),
        (grammar.lengths, 4),
        (grammar.documents.values, width),
    )
    return (
        grammar.documents.lengths.tolist(),
        width,
        *(array.astype(f"<u{size}").tobytes() for array, size in arrays),
    )


def _deserialize_grammar(serialized: pa.StructScalar) -> Grammar:
    def unpack(field: str, size: int) -> np.ndarray:
        return np.frombuffer(serialized[field].as_py(), f"<u{size}").astype(np.int64)

    width = serialized["symbol_bytes"].as_py()
    documents = Ragged.of_lengths(
        unpack("sequence", width), serialized["doc_symbols"].as_py()
    )
    return Grammar(
        unpack("terminals", 4),
        unpack("rules", width).reshape(-1, 2),
        unpack("lengths", 4),
        documents,
    )
