"""A decision-list classifier over categorical features, trained on label frequencies.

Each feature value yields a rule that predicts its most frequent label. A row is classified by its
highest-ranked matching rule. Rules are stored in a distributed table, so there is no limit on
label or feature cardinality, and they contain only hashes of the feature values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import Lookup, lookup_join

# Untrusted rules are ranked by a lower bound this many standard errors below their observed precision.
_WILSON_Z_SCORE = 3.0


@dataclass(frozen=True)
class RuleFeature:
    """A categorical feature whose `value` is null where it doesn't apply.

    Rules in a higher `tier` always take precedence. Within a tier, `trusted` features are ranked by
    observed precision and the others by its lower confidence bound, so an untrusted feature
    overrides a trusted one only where it is significantly more precise.
    """

    value: Column
    tier: int
    trusted: bool = False


def learn_rules(
    examples: DataFrame,
    features: Sequence[RuleFeature],
    label: str,
    weight: Column | None = None,
) -> Lookup:
    """Learn rules from the labelled `examples`. Ties are broken by the smallest label."""
    votes = (
        _explode_rule_keys(examples, features)
        .groupBy("cue", "cue_value", label)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("votes"))
    )
    rules = votes.groupBy("cue", "cue_value").agg(
        F.min_by(label, F.struct(-F.col("votes"), label)).alias("prediction"),
        (F.max("votes") / F.sum("votes")).alias("precision"),
        F.sum("votes").alias("support"),
    )
    precision = F.col("precision")
    support = F.col("support")
    is_trusted = F.get(
        F.lit([feature.trusted for feature in features] + [False]), "cue"
    )
    tier = F.get(
        F.lit(
            [feature.tier for feature in features]
            + [min(feature.tier for feature in features) - 1]
        ),
        "cue",
    )
    rule = F.struct(
        tier.alias("tier"),
        F.when(is_trusted, precision)
        .otherwise(_wilson_lower_bound(precision, support))
        .alias("score"),
        "prediction",
        # Additive smoothing keeps a rule with a single example from getting a confidence of 1.
        ((precision * support + 0.5) / (support + 1)).alias("confidence"),
    )
    return Lookup.of(rules.select("cue", "cue_value", rule.alias("rule")))


def apply_rules(
    rows: DataFrame,
    features: Sequence[RuleFeature],
    rules: Lookup,
    id_columns: Sequence[str],
) -> DataFrame:
    """Classify `rows`, returning `id_columns`, which must identify a row, with `prediction` and `confidence`.

    A row with no known feature value gets the most common label. Both outputs are null only if there are no rules.
    """
    rule_keys = _explode_rule_keys(rows, features).select(
        *id_columns, "cue", "cue_value"
    )
    matched_rules = lookup_join(
        rule_keys, rules, ["cue", "cue_value"], id_columns, "left", costly=True
    )
    best_rules = matched_rules.groupBy(*id_columns).agg(F.max("rule").alias("rule"))
    return best_rules.select(*id_columns, "rule.prediction", "rule.confidence")


def _explode_rule_keys(rows: DataFrame, features: Sequence[RuleFeature]) -> DataFrame:
    """Explode each row into one row per non-null feature, plus one for the catch-all default rule."""
    hashes = [
        F.when(feature.value.isNotNull(), F.xxhash64(feature.value))
        for feature in features
    ]
    hashed = rows.withColumn("_hashes", F.array(*hashes, F.lit(0).cast("long")))
    exploded = hashed.select(
        *rows.columns, F.posexplode_outer("_hashes").alias("cue", "cue_value")
    )
    return exploded.dropna(subset="cue_value")


def _wilson_lower_bound(precision: Column, support: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    z2_over_n = _WILSON_Z_SCORE**2 / support
    margin = F.sqrt(z2_over_n * precision * (1 - precision) + z2_over_n * z2_over_n / 4)
    return (precision + z2_over_n / 2 - margin) / (1 + z2_over_n)
