"""Partition and offset predicates that are pushed down to the scan to skip files and row groups.

They only reduce I/O: each matches a superset of the required messages, so exact filtering must follow.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of partitions listed in a predicate, which bounds the rows collected to the driver.
MAX_NAMED_PARTITIONS = 1024


def collect_start_offsets(positions: DataFrame) -> dict[int, int]:
    """Collect (partition, offset) rows into a dict. Omitted partitions are read from the beginning."""
    return dict(positions.dropna().take(MAX_NAMED_PARTITIONS))


def is_at_or_after_offsets(start_offsets: Mapping[int, int]) -> Column:
    """Match messages at or after their partition's start offset, or in a partition without one."""
    if not start_offsets:
        return F.lit(True)
    partitions = sorted(start_offsets)
    # Express the remaining partitions as ranges, because file statistics can't prune on `not in`.
    gaps = ((low, high) for low, high in pairwise(partitions) if high - low > 1)
    conditions = [
        *(
            f"msg_partition = {partition:d}L and msg_offset >= {start_offsets[partition]:d}L"
            for partition in partitions
        ),
        *(
            f"msg_partition > {low:d}L and msg_partition < {high:d}L"
            for low, high in gaps
        ),
        f"msg_partition < {partitions[0]:d}L or msg_partition > {partitions[-1]:d}L",
    ]
    return F.expr(" or ".join(conditions))


def is_within_offset_range(positions: DataFrame) -> Column:
    """Match messages between their partition's minimum and maximum offsets in `positions`, inclusive."""
    offset_bounds = positions.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    offset_ranges = offset_bounds.dropna().take(MAX_NAMED_PARTITIONS + 1)
    if len(offset_ranges) > MAX_NAMED_PARTITIONS:
        return F.lit(True)
    conditions = (
        f"msg_partition = {partition:d}L and msg_offset >= {low:d}L and msg_offset <= {high:d}L"
        for partition, low, high in offset_ranges
    )
    return F.expr(" or ".join(conditions) or "false")
