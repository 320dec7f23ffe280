"""Nationality imputation for otherwise complete profiles."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import timestamp_ntz_lit
from rosterflow.operators.profiles import field, is_complete, parse_profile_fields
from rosterflow.operators.rules import RuleFeature, apply_rules, learn_rules
from rosterflow.schemas import POSITION_COLUMNS, REQUIRED_FIELDS
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages

_FEATURES = {
    "country": "location.country",
    "state": "location.state",
    "city": "location.city",
    "zone": "location.timezone.description",
    "surname": "name.last",
}


def nationality_imputation(
    spark: SparkSession, data_dir: str, test_from: date = date(2023, 12, 18)
) -> DataFrame:
    """Predict nationality from name and location, for profiles missing it and for a holdout set.

    The model is trained on accepted messages before `test_from`. Later messages are returned with
    their actual nationality, so that prediction accuracy can be evaluated.
    """
    parsed = parse_profile_fields(
        read_messages(spark, data_dir), ["nat"], _FEATURES.values()
    )
    role = (
        F.when(field("nat").isNull(), "impute")
        .when(F.col("msg_ts") < timestamp_ntz_lit(test_from), "train")
        .otherwise("test")
    )
    profiles = materialize(
        parsed.filter(is_complete(name for name in REQUIRED_FIELDS if name != "nat"))
        .select(
            *POSITION_COLUMNS,
            role.alias("row_role"),
            field("nat").alias("actual_nat"),
            *(field(path).alias(name) for name, path in _FEATURES.items()),
        )
        .distinct()
    )
    features = _build_cues()
    rules = learn_rules(profiles.filter("row_role = 'train'"), features, "actual_nat")
    predicted = apply_rules(
        profiles.filter("row_role != 'train'"),
        features,
        rules,
        [*POSITION_COLUMNS, "row_role", "actual_nat"],
    )
    return predicted.withColumnRenamed("prediction", "predicted_nat")


def _build_cues() -> list[RuleFeature]:
    """Build rule features that prefer the country, unless a state or surname suffix within it is clearly more predictive.

    If the country is unknown, the other location fields and the surname are used as fallbacks.
    """
    country = F.col("country")
    surname_suffix = F.right("surname", F.lit(3))

    def cross_with_country(col: Column) -> Column:
        return F.when(country.isNotNull() & col.isNotNull(), F.struct(country, col))

    fallback_cols = (
        F.col("state"),
        F.col("city"),
        F.col("zone"),
        F.col("surname"),
        surname_suffix,
    )
    return [
        RuleFeature(country, tier=2, trusted=True),
        RuleFeature(cross_with_country(F.col("state")), tier=2),
        RuleFeature(cross_with_country(surname_suffix), tier=2),
        *(RuleFeature(col, tier=1) for col in fallback_cols),
    ]
