"""Deduplication by key. Map-side aggregation means a skewed key shuffles only one row per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the maximum `order` for each key. The entire row is kept, including nulls."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the minimum `order` for each key. The entire row is kept, including nulls."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
