"""Skew-resistant window operations that spread each key's rows across tasks.

A plain window over a topic partition or a high-volume email sorts a large share of the data in a single
task. These operators split each key's rows into consecutive blocks that are processed in parallel. Combining
the blocks takes only one or two rows from each, and that step can itself be split into blocks.

Running aggregates read their input twice, so materialize parsed input first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.numbers import floor_div
from rosterflow.functions.times import time_bucket_index
from rosterflow.operators.frames import union_by_name
from rosterflow.schemas import SEND_ORDER
from rosterflow.session import materialize

# Offsets or line numbers per block, and the time span of a block of messages in send order.
NUMBERS_PER_BLOCK = 16_384
TIME_PER_BLOCK = timedelta(minutes=1)

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class BlockedOrdering:
    """A window specification that partitions rows by `keys` and sorts them by `order`.

    `blocks` split that order into contiguous ranges, from the finest level to the coarsest. Each expression
    must be non-decreasing in sort order, and each block must be nested within one block of the next level.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    blocks: Sequence[Column]


def order_by_counter(keys: Sequence[str], number: str) -> BlockedOrdering:
    """Order each key's rows by a counter, such as an offset or a line number."""
    return BlockedOrdering(
        keys, [number], [floor_div(F.col(number), NUMBERS_PER_BLOCK)]
    )


def order_by_send_time(key: str) -> BlockedOrdering:
    """Order each key's messages by timestamp, then position. Bursts sharing a timestamp are split by offset."""
    offset_block = F.struct(
        "msg_ts", "msg_partition", floor_div(F.col("msg_offset"), NUMBERS_PER_BLOCK)
    )
    return BlockedOrdering(
        [key],
        SEND_ORDER,
        [offset_block, time_bucket_index(F.col("msg_ts"), TIME_PER_BLOCK)],
    )


def drop_blocks_unless_skewed(
    rows: DataFrame, ordering: BlockedOrdering
) -> BlockedOrdering:
    """Remove the blocks from `ordering` if no key has more rows than fit in one block.

    Each block level shuffles full rows, while this check shuffles only keys. It scans `rows`, so cache them first.
    """
    skewed_keys = (
        rows.groupBy(*ordering.keys).count().filter(F.col("count") > NUMBERS_PER_BLOCK)
    )
    return ordering if skewed_keys.take(1) else replace(ordering, blocks=[])


def with_previous(
    rows: DataFrame, ordering: BlockedOrdering, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns`, or null for a key's first row.

    The lag is first computed within each block. The first and last rows of each block are then
    resolved at successively coarser levels, ending with a window over the whole key.
    """
    block_keys = (
        F.when(F.col("_cut") == level, block)
        for level, block in enumerate(ordering.blocks)
    )
    block_window = Window.partitionBy(*ordering.keys, *block_keys).orderBy(
        *ordering.order
    )
    link_columns = {
        "previous": F.coalesce(
            "previous", F.lag(F.struct(*columns)).over(block_window)
        ),
        "_has_next": F.col("_has_next")
        | F.lead(F.lit(True), default=False).over(block_window),
    }
    is_resolved = F.col("previous").isNotNull() & F.col("_has_next")
    linked = rows.withColumns(
        {"previous": F.lit(None), "_has_next": F.lit(False), "_cut": F.lit(0)}
    )
    for level in range(len(ordering.blocks) + 1):
        linked = linked.withColumn(
            "_cut", F.when(is_resolved, F.col("_cut")).otherwise(level)
        ).withColumns(link_columns)
    return linked.select(*rows.columns, "previous")


def running_max(
    rows: DataFrame,
    ordering: BlockedOrdering,
    name: str,
    value: Column,
    own_row: bool = True,
) -> DataFrame:
    """Add the running maximum of `value` as `name`, including the current row if `own_row` is true."""
    return _running_aggregate(rows, ordering, name, value, F.max, own_row)


def running_min(
    rows: DataFrame, ordering: BlockedOrdering, name: str, value: Column
) -> DataFrame:
    """Add the running minimum of `value` as `name`, including the current row."""
    return _running_aggregate(rows, ordering, name, value, F.min)


def running_sum(
    rows: DataFrame, ordering: BlockedOrdering, name: str, value: Column
) -> DataFrame:
    """Add the running sum of `value` as `name`, including the current row."""
    return _running_aggregate(rows, ordering, name, value, F.sum)


def running_count(
    rows: DataFrame, ordering: BlockedOrdering, name: str, condition: Column
) -> DataFrame:
    """Add the running count of rows matching `condition` as `name`, including the current row."""
    return running_sum(rows, ordering, name, F.when(condition, 1).otherwise(0))


def _running_aggregate(
    rows: DataFrame,
    ordering: BlockedOrdering,
    name: str,
    value: Column,
    agg_func: Callable[[str], Column],
    own_row: bool = True,
) -> DataFrame:
    """Compute a running aggregate, seeding each block with a carry row that aggregates all preceding blocks."""
    blocks = {
        f"_block_{len(ordering.blocks) - level}": block
        for level, block in enumerate(ordering.blocks)
    }
    blocked_rows = rows.withColumns(
        {**blocks, "_value": value, "_is_carry": F.lit(False)}
    )
    if blocks:
        finest, *coarser = blocks
        summaries = blocked_rows.groupBy(*ordering.keys, *blocks).agg(
            agg_func("_value").alias("_summary")
        )
        summary_ordering = replace(
            ordering, order=[finest], blocks=[F.col(block) for block in coarser]
        )
        carry_rows = _running_aggregate(
            summaries,
            summary_ordering,
            "_value",
            F.col("_summary"),
            agg_func,
            own_row=False,
        )
        blocked_rows = union_by_name(
            blocked_rows,
            carry_rows.drop("_summary").withColumn("_is_carry", F.lit(True)),
        )
    block_window = Window.partitionBy(*ordering.keys, *blocks).orderBy(
        F.desc("_is_carry"), *ordering.order
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if own_row else -1
    )
    result = blocked_rows.withColumn("_value", agg_func("_value").over(running_window))
    return result.filter(~F.col("_is_carry")).select(
        *rows.columns, F.col("_value").alias(name)
    )


def asof_join_min(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    position: str,
    value: str,
    *block_sizes: int,
) -> DataFrame:
    """As-of join: add the minimum `value` of the events with the row's `key` at or after its `position`.

    Both sides must have the `key` and integer `position` columns. They are unioned and scanned in descending
    order, which avoids join fan-out. `block_sizes` go from finest to coarsest, each a multiple of the
    previous one. Reads both sides twice.
    """
    is_row = F.col("_is_row")
    combined = rows.withColumn("_is_row", F.lit(True)).unionByName(
        events.select(key, position, value, F.lit(False).alias("_is_row")),
        allowMissingColumns=True,
    )
    blocks = [-floor_div(F.col(position), size) for size in block_sizes]
    descending_order = BlockedOrdering([key], [F.desc(position), is_row], blocks)
    matched = running_min(combined, descending_order, "_least", F.col(value))
    return matched.filter(is_row).select(*rows.columns, F.col("_least").alias(value))


def with_rank(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number as `name` using a range-partitioned sort. `order` must have no ties."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_rows.withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_id", _ROW_BITS))
    # One row per range, so both the window and the broadcast are bounded by the number of partitions.
    rows_before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    range_offsets = (
        numbered.groupBy("_range")
        .count()
        .select("_range", rows_before.alias("_rows_before"))
    )
    rank = F.col("_rows_before") + F.col("_id") % (1 << _ROW_BITS) + 1
    return numbered.join(F.broadcast(range_offsets), "_range").select(
        *rows.columns, rank.alias(name)
    )
