"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring to store. Adding
a shard moves an even share of rows from each existing shard to the new one; no other rows move.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.workers import prepare_workers
from rosterflow.session import get_shuffle_partitions

# Multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)

_BLOCKS_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard in [0, `num_shards`). Takes about ln(num_shards) iterations."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1) * (
            2.0**31 / ((state >> np.uint64(33)) + np.uint64(1))
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, key: str, num_shards: int, output_col: str = "shard"
) -> DataFrame:
    """Add each row's shard id as `output_col`, replacing that column if it exists. Does not shuffle.

    The key may have any type. Equal keys map to the same shard, as do all null keys.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(df.sparkSession)

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return df.withColumn(
        output_col, F.arrow_udf(compute_shard_ids, "int")(F.xxhash64(key))
    )


def assign_shards(
    df: DataFrame, key: str, num_shards: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within each shard.

    Slots are ordered by a hash of the key and `tie_breakers`, giving each shard a deterministic
    pseudo-random order. Pass tie-breakers for skewed keys to spread a hot key's rows across tasks.
    Rows that match on all these columns get adjacent slots. Existing `shard` and `slot` columns are
    replaced, all others are preserved, and empty input gives empty output. The key columns are read twice.

    No task processes a whole shard: each shard is split into blocks by that hash, and only the block
    sizes are summed across the shard.
    """
    sort_hash = F.xxhash64(F.lit("slot"), key, *tie_breakers)
    block_bits = max(
        1,
        (
            _BLOCKS_PER_PARTITION
            * get_shuffle_partitions(df.sparkSession)
            // num_shards
        ).bit_length(),
    )
    packed = df.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), sort_hash.alias("place")
    )
    sharded = with_shard(packed, "key", num_shards).withColumn(
        "block", F.shiftright("place", 64 - block_bits)
    )

    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    block_offsets = (
        sharded.groupBy("shard", "block")
        .count()
        .select("shard", "block", block_offset.alias("rows"))
    )
    # A block's offset row has a null `place`, so it sorts first and seeds the running sum.
    with_offsets = sharded.withColumn("rows", F.lit(1)).unionByName(
        block_offsets, allowMissingColumns=True
    )
    preceding_rows = (
        Window.partitionBy("shard", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_slots = with_offsets.withColumn(
        "slot", F.sum("rows").over(preceding_rows)
    ).filter(F.col("place").isNotNull())
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return with_slots.select(row.alias("row")).select("row.*")


def find_rows_to_reshard(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with their `shard` and `new_shard`."""
    sharded = with_shard(
        with_shard(df, key, num_shards), key, new_num_shards, "new_shard"
    )
    return sharded.filter(F.col("shard") != F.col("new_shard"))
