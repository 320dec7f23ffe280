"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs of names in a group.

Each name is split into three or more segments. Two edits affect at most two segments, so removing
those two leaves substrings that also occur in the matching name, at positions known to within one
character. Names are bucketed by these substrings, and only names that share a bucket are compared.

Oversized buckets, caused by many similar names, are split recursively on the removed segments.
Splitting stops at two remaining characters, where all names in a bucket are guaranteed to match.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.session import materialize

MAX_EDITS = 2

# Buckets with more names than this are split.
_NAMES_PER_BUCKET = 100

# Possible shifts of the substring between the two edits when the other name is 0, 1 or 2 characters longer.
_SHIFTS = "array(array(-1, 0, 1), array(0, 1), array(1))[growth]"
_NO_SHIFT = "array(0)"


def find_similar_names(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all unique pairs of different names with equal `keys` and an edit distance of at most two.

    `names` must have one row per `keys` and `name`, and is read more than once. The result has the `keys`,
    `name_a`, `name_b` and `name_distance` columns.
    """
    distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    return (
        generate_candidate_pairs(names, keys)
        .withColumn("name_distance", distance)
        .filter("name_distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate candidate pairs for the edit-distance check. They include every match and may contain duplicates."""
    bucketed = names.select(
        *keys, "name", F.col("name").alias("rest"), F.xxhash64(*keys).alias("bucket")
    )
    bucketed = materialize(
        _join_buckets(
            bucketed, _find_oversized_buckets(1, bucketed), "inner"
        ).withColumn("parity", _char_parity_signature())
    )
    shorter = bucketed.withColumn("growth", F.lit(0))
    longer = bucketed.withColumn(
        "growth", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS)))
    )
    candidates = []
    while True:
        sides = _explode_segment_pairs(
            shorter, keys, _NO_SHIFT
        ), _explode_segment_pairs(longer, keys, _SHIFTS)
        oversized = _find_oversized_buckets(
            _NAMES_PER_BUCKET, sides[0].filter(F.length("rest") > MAX_EDITS)
        )
        if oversized.row_count == 0:
            return union_by_name(*candidates, _join_candidates(*sides, keys))
        candidates.append(
            _join_candidates(
                *(_join_buckets(side, oversized, "anti") for side in sides), keys
            )
        )
        shorter, longer = (
            materialize(_join_buckets(side, oversized, "inner")) for side in sides
        )


def _char_parity_signature() -> Column:
    """Build a 64-bit signature in which each character of the name flips one bit. An edit changes at most two bits."""

    def flip_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(character) % 64)
        )

    return F.aggregate(
        F.regexp_extract_all("name", F.lit("(?s)."), 0), F.lit(0).cast("long"), flip_bit
    )


def _find_oversized_buckets(max_size: int, names: DataFrame) -> Lookup:
    """Return the buckets with more than `max_size` names. Larger buckets are assigned more `segments`."""
    oversized = names.groupBy("bucket").count().filter(F.col("count") > max_size)
    return Lookup.of(
        oversized.select(
            "bucket",
            (MAX_EDITS + F.ceil(F.log10("count"))).cast("int").alias("segments"),
        )
    )


def _join_buckets(names: DataFrame, buckets: Lookup, how: str) -> DataFrame:
    return lookup_join(names, buckets, ["bucket"], ["name"], how)


def _join_candidates(
    shorter: DataFrame, longer: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Put the bucket first so that the sort rarely has to compare string keys.
    join_keys = ["bucket", *keys]
    # Prevent a broadcast: Spark's size estimate ignores that each name was exploded into many buckets.
    left = shorter.selectExpr(*join_keys, "name as name_a", "parity as parity_a").hint(
        "merge"
    )
    pairs = left.join(
        longer.selectExpr(*join_keys, "name as name_b", "parity as parity_b"), join_keys
    )
    candidates = pairs.filter(f"bit_count(parity_a ^ parity_b) <= {2 * MAX_EDITS}")
    return candidates.filter(
        "(length(name_a), name_a) < (length(name_b), name_b)"
    ).select(*keys, "name_a", "name_b")


def _explode_segment_pairs(
    names: DataFrame, keys: Sequence[str], shifts: str
) -> DataFrame:
    """Return one row per name, shift and segment pair (`i`, `j`). The two segments become the new `rest`."""
    segment_pairs = (
        names.selectExpr(
            "*", "length(rest) - growth as size", f"explode({shifts}) as shift"
        )
        .withColumn("i", F.expr("explode(sequence(0, segments - 2))"))
        .withColumn("j", F.expr("explode(sequence(i + 1, segments - 1))"))
        # Adjacent segments have no substring between them, so one shift per length difference is enough.
        .filter("size >= 0 and (j > i + 1 or shift = growth div 2)")
    )

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * size div segments)"

    boundaries = [
        "0",
        segment_start("i"),
        f"{segment_start('i + 1')} + shift",
        f"{segment_start('j')} + shift",
        f"{segment_start('j + 1')} + growth",
    ]
    prefix, segment_i, middle, segment_j, suffix = (
        F.expr(f"substring(rest, {begin} + 1, {end} - ({begin}))")
        for begin, end in pairwise([*boundaries, "size + growth"])
    )
    bucket = F.xxhash64("bucket", "size", "i", "j", prefix, middle, suffix).alias(
        "bucket"
    )
    return segment_pairs.select(
        *keys,
        "name",
        "parity",
        "growth",
        F.concat(segment_i, segment_j).alias("rest"),
        bucket,
    )
