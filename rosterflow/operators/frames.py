"""Helpers for building and combining small DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Like `union_by_name`, but prepend `source_col` with the name of each row's source DataFrame."""
    return union_by_name(
        *(
            df.select(F.lit(name).alias(source_col), "*")
            for name, df in dfs_by_name.items()
        )
    )


def labels(spark: SparkSession, **values_by_column: Iterable[str]) -> DataFrame:
    """Return the Cartesian product of the given labels, so that reports can include zero-count rows."""
    df = spark.range(0, 1, 1, 1).drop("id")
    for column, values in values_by_column.items():
        df = df.withColumn(column, F.explode(F.lit(list(values))))
    return df
