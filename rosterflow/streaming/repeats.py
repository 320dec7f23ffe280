"""Deduplicate messages by partition and offset, regardless of how often or how late they are redelivered."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config
from rosterflow.operators.offsets import is_within_offset_range
from rosterflow.schemas import LONG, POSITION_COLUMNS, build_struct
from rosterflow.session import cached, run_together
from rosterflow.sinks.tables import BatchTable
from rosterflow.streaming.runner import BatchWriter, QueryMonitor, run_stream

# Seen offsets are stored as one row per block: the block's start offset and a bitmap with one bit per offset.
_BLOCK_SCHEMA = build_struct(msg_partition=LONG, msg_offset=LONG, bits=LONG)
_OFFSETS_PER_BLOCK = 64

# Up to this size, reading all bitmaps is cheaper than running a job to find the ones a batch needs.
FEW_BITMAP_BYTES = 1 << 18


def run_deduplicated_stream(
    deliveries: DataFrame,
    write_batch: BatchWriter,
    config: Config,
    name: str,
    watch: QueryMonitor | None = None,
) -> None:
    """Like `run_stream`, but pass `write_batch` cached messages that are deduplicated across batches.

    Spark's Kafka source never repeats an offset within a query, so its batches skip deduplication.
    """

    def write_cached(messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            write_batch(messages, batch_id)

    if config.topic.may_repeat:
        seen = seen_offsets(deliveries.sparkSession, config, name)
        run_stream(
            deliveries,
            partial(_write_deduplicated_batch, seen, write_batch),
            config,
            name,
            watch=watch,
        )
    else:
        run_stream(deliveries, write_cached, config, name, watch=watch)


def seen_offsets(spark: SparkSession, config: Config, name: str) -> BatchTable:
    """Open the bitmap table of offsets processed by the stream `name`. It is part of the stream's checkpoint."""

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*POSITION_COLUMNS).agg(F.bit_or("bits").alias("bits"))

    return BatchTable(
        spark,
        f"{config.progress_dir}/{name}/seen_offsets",
        _BLOCK_SCHEMA,
        merge_bitmaps,
    )


def _write_deduplicated_batch(
    seen: BatchTable, write_batch: BatchWriter, batch: DataFrame, batch_id: int
) -> None:
    """Write the batch's unseen messages and mark their offsets as seen.

    Only bitmaps from earlier batches are read, so replays are idempotent. A large bitmap table is
    filtered to the batch's offset range.
    """
    prior_bitmaps = seen.read_unmerged(batch_id)
    with ExitStack() as cache_stack:
        if seen.size_bytes(batch_id) > FEW_BITMAP_BYTES:
            cache_stack.enter_context(cached(batch, lazily=True))
            prior_bitmaps = prior_bitmaps.filter(
                is_within_offset_range(_build_offset_bitmaps(batch))
            )
        is_same_block = (F.col("msg_partition") == F.col("_partition")) & (
            _block() == F.col("_block")
        )
        is_seen = is_same_block & (F.col("_bits").bitwiseAND(_offset_bitmask()) != 0)
        new_messages = batch.join(
            prior_bitmaps.toDF("_partition", "_block", "_bits"), is_seen, "anti"
        ).distinct()
        cache_stack.enter_context(cached(new_messages))
        mark_seen = partial(seen.append, _build_offset_bitmaps(new_messages), batch_id)
        run_together(
            batch.sparkSession, partial(write_batch, new_messages, batch_id), mark_seen
        )


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    return messages.select(
        "msg_partition", _block().alias("msg_offset"), _offset_bitmask().alias("bits")
    ).dropna()


def _block() -> Column:
    return F.col("msg_offset").bitwiseAND(-_OFFSETS_PER_BLOCK)


def _offset_bitmask() -> Column:
    return F.expr(f"shiftleft(1L, int(msg_offset & {_OFFSETS_PER_BLOCK - 1}))")
