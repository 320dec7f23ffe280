"""Field-level profiling and schema drift detection for message bodies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.json_text import build_schema_regex, json_skeleton
from rosterflow.functions.numbers import total
from rosterflow.functions.text import is_blank
from rosterflow.operators.frames import labels, union_by_name
from rosterflow.operators.profiles import unpivot_leaf_fields, parse
from rosterflow.schemas import INT, LEAF_PATHS, POSITION_COLUMNS, PROFILE, walk_schema
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages

# The type that the schema expects at each dotted field path.
_DECLARED_TYPES = {
    path: (
        "object"
        if isinstance(data_type, StructType)
        else "integer" if data_type == INT else "string"
    )
    for path, data_type in walk_schema(PROFILE)
}
_MAX_DEPTH = 1 + max(path.count(".") for path in LEAF_PATHS)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and exact distinct counts per leaf field, over all message bodies that are JSON objects."""
    profiles = (
        parse(read_messages(spark, data_dir))
        .select(*POSITION_COLUMNS, "profile")
        .dropna(subset="profile")
        .distinct()
    )
    value_counts = unpivot_leaf_fields(profiles).groupBy("field_path", "value").count()
    return (
        union_by_name(value_counts, labels(spark, field_path=LEAF_PATHS))
        .groupBy("field_path")
        .agg(
            total("count").alias("messages"),
            total(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            total(F.when(is_blank("value"), F.col("count"))).alias("blank_count"),
            F.count("value").alias("distinct_values"),
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown keys and type mismatches that parsing drops or coerces, with first and last seen timestamps.

    Bodies that match the schema regex are skipped without parsing. The rest are reduced to a
    small set of distinct JSON skeletons, each of which is checked once.
    """
    body = F.col("msg_value").cast("string")
    candidates = read_messages(spark, data_dir).filter(
        ~body.rlike(rf"\A\s*+{build_schema_regex(PROFILE)}")
    )
    json_objects = parse(candidates, paths=()).filter(F.col("profile").isNotNull())
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    skeletons = (
        json_objects.select(
            *POSITION_COLUMNS, "msg_ts", json_skeleton(body).alias("json")
        )
        .distinct()
        .groupBy("json")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    issue = (
        F.when(F.col("declared").isNull(), "unknown_key")
        .when(F.col("json").isNull(), None)
        .when(
            (F.col("declared") == "integer")
            & F.col("json").try_cast("int").isNotNull(),
            None,
        )
        .when(F.col("declared") != F.col("json_type"), "wrong_type")
    )
    issues = (
        _explode_json_keys(materialize(skeletons))
        .withColumn("issue", issue)
        .dropna(subset="issue")
    )
    # A key containing a dot can have the same path as a nested key; deduplicate so the message is counted once.
    per_skeleton = issues.drop("json", "declared").distinct()
    return per_skeleton.groupBy("field_path", "issue", "json_type").agg(
        F.sum("messages").alias("messages"), *time_range_aggs
    )


def _explode_json_keys(skeletons: DataFrame) -> DataFrame:
    """Explode each JSON skeleton into one row per key, descending into objects that the schema declares as structs."""
    declared_types = F.map_from_arrays(
        F.lit(list(_DECLARED_TYPES)), F.lit(list(_DECLARED_TYPES.values()))
    )
    parents = skeletons.withColumns(
        {"skeleton_id": F.sha2("json", 256), "field_path": F.lit(None).cast("string")}
    )
    path = F.concat_ws(".", "field_path", "key")
    field_columns = {
        "field_path": path,
        "json": F.col("value"),
        "json_type": _json_type(F.col("value")),
        "declared": F.when(
            ~F.col("key").contains("."), F.try_element_at(declared_types, path)
        ),
    }
    levels = []
    for _ in range(_MAX_DEPTH):
        parsed = parents.withColumn(
            "members", F.from_json("json", "map<string, string>")
        )
        members = parsed.select(
            *parents.columns, F.inline(_deduplicate_keys(F.col("members")))
        )
        levels.append(members.withColumns(field_columns).drop("key", "value"))
        parents = levels[-1].filter("declared = 'object' and json_type = 'object'")
    return union_by_name(*levels)


def _deduplicate_keys(members: Column) -> Column:
    keys = F.map_keys(members)
    entries = F.map_entries(members)
    last_per_key = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        last_per_key
    )


def _json_type(value: Column) -> Column:
    """Infer the JSON type of a skeleton value that was parsed as text. Only string values can be empty."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
