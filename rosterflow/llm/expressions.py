"""Array expressions shared by the pure Spark SQL operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUMS_PER_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it at each use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0.

    Appending to an array copies it, so the sums are built in small blocks, each seeded with the running total.
    """

    def scan(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        # Avoid `slice`, which would copy the whole array for every block.
        def get_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _SUMS_PER_BLOCK, F.size(values)) - 1
            )
            return F.when(
                start < F.size(values), F.transform(indices, lambda i: values[i])
            ).otherwise(F.array())

        return F.transform(
            F.sequence(F.lit(0), F.size(values), F.lit(_SUMS_PER_BLOCK)), get_block
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(F.transform(blocks, array_sum), F.lit(0).cast("long")),
            1,
            F.size(blocks),
        )
        sums = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 1, _SUMS_PER_BLOCK),
        )
        return F.flatten(sums)

    return let(let(numbers, split_into_blocks), scan_blocks)


def merged_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping ones into the earliest. The first struct fields must be `start` and `end`.

    With starts and ends sorted separately, a new span begins wherever an end is at or before the next start.
    """

    def merge(ordered: Column, ends: Column) -> Column:
        first_spans = F.filter(
            ordered,
            lambda span, i: F.coalesce(
                F.get(ends, i - 1) <= span["start"], F.lit(True)
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: F.coalesce(
                end <= F.get(ordered, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            F.sort_array(ordered["end"]), lambda ends: merge(ordered, ends)
        ),
    )
