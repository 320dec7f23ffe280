"""Skew-resistant joins using broadcasting, salting and bitmap prefilters."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType

from rosterflow.functions.numbers import total
from rosterflow.schemas import walk_schema
from rosterflow.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_BYTES_PER_FIELD = 16

# Salted keys are hash-partitioned, so the load only balances if each partition gets many of them.
_SLICES_PER_PARTITION = 16

# Maximum number of 64-bit words in the bitmap filter: about 32 MB including indices, regardless of input size.
_FILTER_WORDS = 1 << 21

# At this many keys per word, the filter's false positive rate is about 40%.
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class Lookup:
    """The materialized side of a join, with its row count and estimated size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize `rows` and collect size metrics in the same pass."""
        materialized, metrics = materialize_with_metrics(
            rows, row_count=F.count("*"), size_bytes=total(estimate_row_bytes(rows))
        )
        return cls(materialized, **metrics)

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a transformation that adds no data, such as a rename. The original size remains an upper bound."""
        return replace(self, rows=transform(self.rows))

    def fits_broadcast(self) -> bool:
        """Return whether the estimated size is within the session's broadcast threshold."""
        return self.size_bytes <= _get_broadcast_threshold(self.rows.sparkSession)

    def fits_key_filter(self) -> bool:
        """Return whether the row count is low enough for `prefilter_by_keys` to reject most non-matching keys."""
        return self.row_count <= _FILTER_WORDS * _MAX_KEYS_PER_WORD

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if they are small enough, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast() else "merge")

    def sift(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `table` by this lookup's keys without shuffling it. Unmatched rows may remain."""
        if self.fits_broadcast():
            return table.join(self.hinted(), list(keys), "semi")
        if self.fits_key_filter():
            return prefilter_by_keys(table, F.struct(*keys), self.rows, F.struct(*keys))
        return table


def lookup_join(
    rows: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `lookup`; `how` is inner, left, semi or anti.

    A small enough lookup is broadcast. Otherwise, skewed keys are salted by the `spread_by` columns
    and their lookup rows are replicated for every salt. Salting reads `rows` twice, so set `costly`
    to materialize expensive input, such as freshly parsed messages. Inner and semi joins prefilter
    `rows` before materializing and salting.
    """
    if lookup.fits_broadcast():
        return rows.join(lookup.hinted(), list(keys), how)
    if how in ("inner", "semi"):
        rows = lookup.sift(rows, keys)
    if costly:
        rows = materialize(rows)
    skewed_keys = F.broadcast(_find_skewed_keys(rows, lookup.rows, keys))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            skewed_keys, F.xxhash64(*keys) == F.col("_hash"), "left"
        ).select(*side.columns, salt.alias("_salt"))

    salted = with_salt(rows, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup = with_salt(
        lookup.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_skewed_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `_hash` and salt count (`_salts`) of each key that exceeds one slice of the join's workload.

    Slices are a fixed number per shuffle partition and outnumber these keys, so the result is safe to broadcast.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys).alias("_hash")
    combined = rows.select(key_hash, F.lit(True).alias("is_row")).union(
        lookup.select(key_hash, F.lit(False))
    )
    row_count = F.count_if("is_row")
    lookup_count = F.count_if(~F.col("is_row"))
    key_stats = combined.groupBy("_hash").agg(
        row_count.alias("rows"),
        (row_count * F.greatest(lookup_count, F.lit(1.0))).alias("work"),
    )
    required_salts = F.ceil(
        num_slices * F.try_divide("work", key_stats.agg(F.sum("work")).scalar())
    )
    return key_stats.select(
        "_hash", F.least("rows", required_salts).alias("_salts")
    ).filter(F.col("_salts") > 1)


def semi_join(table: DataFrame, lookup: Lookup, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a wide `table` whose `keys` are in `lookup`. The keys must identify a record.

    If the lookup is too large to broadcast, only rows that pass the bitmap filter are shuffled.
    """
    if not lookup.fits_broadcast():
        table = lookup.sift(table, keys)
    return table.join(lookup.hinted(), list(keys), "semi").select(*table.columns)


def anti_join(table: DataFrame, lookup: Lookup, keys: Sequence[str]) -> DataFrame:
    """Return the complement of `semi_join`. Rows the bitmap filter rules out bypass the shuffle via a second scan."""
    if lookup.fits_broadcast() or not lookup.fits_key_filter():
        return table.join(lookup.hinted(), list(keys), "anti").select(*table.columns)
    unmatched, candidates = split_by_key_filter(table, lookup.rows, keys)
    return unmatched.unionByName(candidates.join(lookup.hinted(), list(keys), "anti"))


def split_by_key_filter(
    table: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into definite non-matches and possible matches against `lookup`, without shuffling it."""
    key = F.struct(*keys)
    return _apply_bitmap_filter(table, key, lookup, key, "anti"), _apply_bitmap_filter(
        table, key, lookup, key, "semi"
    )


def prefilter_by_keys(
    table: DataFrame, table_key: Column, lookup: DataFrame, lookup_key: Column
) -> DataFrame:
    """Return all rows of `table` whose key is in `lookup`, plus some false positives, without shuffling `table`.

    The lookup keys are hashed into a fixed-size bitmap, which is broadcast. Both keys must have
    the same type. Micro-batches use this to prune a large table before exact matching.
    """
    return _apply_bitmap_filter(table, table_key, lookup, lookup_key, "semi")


def _apply_bitmap_filter(
    table: DataFrame, table_key: Column, lookup: DataFrame, lookup_key: Column, how: str
) -> DataFrame:
    def word_index(key: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_FILTER_WORDS))

    def bit_mask(key: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.xxhash64(key), F.lit(64)).cast("int"),
        )

    bitmap = lookup.groupBy(word_index(lookup_key).alias("_word")).agg(
        F.bit_or(bit_mask(lookup_key)).alias("_bits")
    )
    is_bit_set = (word_index(table_key) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask(table_key)) != 0
    )
    return table.join(F.broadcast(bitmap), is_bit_set, how)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size, erring on the high side. Arrays and maps aren't supported."""
    fields = dict(walk_schema(rows.schema))
    if any(isinstance(data_type, ArrayType | MapType) for data_type in fields.values()):
        raise TypeError("the size of arrays and maps isn't measured")
    variable_length_paths = (
        path
        for path, data_type in fields.items()
        if isinstance(data_type, StringType | BinaryType)
    )
    lengths = (f"coalesce(octet_length({path}), 0)" for path in variable_length_paths)
    return F.expr(" + ".join([f"{_BYTES_PER_FIELD * len(fields)}L", *lengths]))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
