"""Personal data (PII) classification of fields based only on their values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import concat_matching_names
from rosterflow.operators.keyed import min_row_per_key
from rosterflow.operators.profiles import unpivot_leaf_fields, parse
from rosterflow.operators.rules import RuleFeature, apply_rules, learn_rules
from rosterflow.schemas import LEAF_PATHS
from rosterflow.sources.tables import read_messages, read_table, repartition_if_needed

# Character classes that make up a value's `alphabet` feature.
_CHARACTER_CLASSES = {"digit": "[0-9]", "upper": r"\p{Lu}", "lower": r"[\p{Ll}\p{Lo}]"}


def personal_data_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a personal data class for each field of the fetched profiles, which aren't in the register.

    The rules are trained on the values of registered message fields. Each fetched value is then
    classified independently, and a field is assigned the class with the most votes.
    """
    # Safe to broadcast: at most one row per leaf field of the schema.
    registered = F.broadcast(
        get_registered_classes(read_table(spark, data_dir, "processing_register"))
    )
    examples = _get_non_empty_values(parse(read_messages(spark, data_dir))).join(
        registered, "field_path"
    )
    examples = _with_shape_features(
        examples.groupBy("registered_class", "value").count()
    )
    # Log-scale the counts so that a few very frequent values don't dominate the predictions for rare ones.
    rules = learn_rules(
        examples, _build_cues(), "registered_class", weight=F.floor(F.log2("count")) + 1
    )

    fetched = repartition_if_needed(
        read_table(spark, data_dir, "fetched_users"), "fetch_id"
    )
    values = _with_shape_features(
        _get_non_empty_values(fetched).groupBy("field_path", "value").count()
    )
    votes = (
        apply_rules(values, _build_cues(), rules, ["field_path", "value", "count"])
        .groupBy("field_path", "prediction")
        .agg(F.sum("count").alias("votes"))
    )
    top_class = F.min_by("prediction", F.struct(-F.col("votes"), "prediction"))
    predictions = votes.groupBy("field_path").agg(
        F.sum("votes").alias("value_count"),
        top_class.alias("predicted_class"),
        F.when(top_class.isNotNull(), F.max("votes") / F.sum("votes")).alias(
            "vote_share"
        ),
    )
    return predictions.join(registered, "field_path", "left").select(
        "field_path", "value_count", "registered_class", "predicted_class", "vote_share"
    )


def get_registered_classes(register: DataFrame) -> DataFrame:
    """Return the first non-null data class registered for each leaf field of a message."""
    entries = register.filter("dataset = 'profile_messages' and data_class is not null")
    first_entries = min_row_per_key(
        entries.filter(F.col("field_path").isin(*LEAF_PATHS)),
        ["field_path"],
        ["entry_id"],
    )
    return first_entries.select(
        "field_path", F.col("data_class").alias("registered_class")
    )


def _get_non_empty_values(profiles: DataFrame) -> DataFrame:
    return unpivot_leaf_fields(profiles).filter(F.col("value") != "")


def _with_shape_features(values: DataFrame) -> DataFrame:
    """Add `alphabet` (the value's character classes) and `outline` (the value with each word or number as 'w')."""
    alphabet = concat_matching_names(
        {
            name: F.col("value").rlike(pattern)
            for name, pattern in _CHARACTER_CLASSES.items()
        }
    )
    return values.withColumns(
        {
            "alphabet": alphabet,
            "outline": F.regexp_replace("value", r"[0-9\p{L}\p{M}]++", "w"),
        }
    )


def _build_cues() -> list[RuleFeature]:
    """Build the rule features from most to least specific: the exact value, then increasingly coarse shape features."""
    feature_cols = (
        F.col("value"),
        F.struct("outline", "alphabet", F.length("value")),
        F.struct("outline", "alphabet"),
        F.col("alphabet"),
    )
    return [RuleFeature(col, tier=-rank) for rank, col in enumerate(feature_cols)]
