"""Match messages to micro-batches using a consumer's checkpointed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.logs import filter_entry_start_lines
from rosterflow.operators.sequences import NUMBERS_PER_BLOCK, asof_join_min

# Matches the start of the store's log entry for a batch, capturing the batch id and outcome.
_STORE_LOG_PATTERN = r"\Abatch (0|-?[1-9][0-9]*) (written|failed)"


def with_batch(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Add `batch_id` and `committed_at` of the lowest-numbered batch that read past each message, or nulls if none.

    `batch_offsets` grows with the topic, so this avoids both a broadcast and a range join.
    `messages` is read twice; materialize it first if it comes from parsing.
    """
    last_offsets = batch_offsets.select(
        "msg_partition",
        (F.col("end_offset") - 1).alias("msg_offset"),
        F.struct("batch_id", "committed_at").alias("batch"),
    )
    joined = asof_join_min(
        messages,
        last_offsets,
        "msg_partition",
        "msg_offset",
        "batch",
        NUMBERS_PER_BLOCK,
    )
    return joined.select(*messages.columns, "batch.*")


def get_batch_states(batch_offsets: DataFrame) -> DataFrame:
    """Return one row per batch, with `is_committed` true if it was committed on all its partitions."""
    return batch_offsets.groupBy("batch_id").agg(
        F.every(F.col("committed_at").isNotNull()).alias("is_committed")
    )


def get_partition_progress(batch_offsets: DataFrame) -> DataFrame:
    """Return the highest committed and planned end offsets (exclusive) for each partition."""
    return batch_offsets.groupBy("msg_partition").agg(
        F.max(F.when(F.col("committed_at").isNotNull(), F.col("end_offset"))).alias(
            "committed_offset"
        ),
        F.max("end_offset").alias("planned_offset"),
    )


def filter_uncommitted(messages: DataFrame, progress: Lookup) -> DataFrame:
    """Return the messages not yet committed according to `progress`, a lookup of `get_partition_progress`."""
    joined = lookup_join(messages, progress, ["msg_partition"], ["msg_offset"], "left")
    return joined.filter(
        "committed_offset is null or msg_offset >= committed_offset"
    ).select(*messages.columns)


def find_lost_batches(log_lines: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Return the ids of committed batches for which the store logged a failure but no successful write."""
    store_entries = filter_entry_start_lines(log_lines).filter(
        (F.col("component") == "store") & F.col("text").rlike(_STORE_LOG_PATTERN)
    )
    outcomes = store_entries.groupBy(
        F.regexp_extract("text", _STORE_LOG_PATTERN, 1)
        .try_cast("long")
        .alias("batch_id")
    ).agg(
        F.every(F.regexp_extract("text", _STORE_LOG_PATTERN, 2) == "failed").alias(
            "only_failed"
        )
    )
    with_commit_state = outcomes.join(get_batch_states(batch_offsets), "batch_id")
    return with_commit_state.filter("only_failed and is_committed").select("batch_id")
