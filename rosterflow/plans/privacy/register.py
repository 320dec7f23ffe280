"""Processing register coverage reporting and register-based data minimization for messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.functions.numbers import count_true
from rosterflow.functions.text import concat_matching_names
from rosterflow.operators.frames import union_with_source
from rosterflow.operators.profiles import field, parse
from rosterflow.schemas import (
    FLAT_COLUMNS,
    LEAF_PATHS,
    POSITION_COLUMNS,
    PROFILE,
    prune_schema,
)
from rosterflow.session import resolve_output_dir
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_messages, read_table


def processing_register_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the processing register with each field's non-null record count and audit finding.

    Unregistered fields and entries for unknown fields are included. The report contains no personal data.
    """
    field_counts = union_with_source(
        {
            "profile_messages": _count_message_fields(read_messages(spark, data_dir)),
            "stored_profiles": _count_per_field(
                read_table(spark, data_dir, "stored_profiles"),
                {name: F.count(name) for name in FLAT_COLUMNS},
            ),
        },
        "dataset",
    )
    finding = (
        F.when(F.col("entry_id").isNull(), "unregistered")
        .when(F.col("records_holding").isNull(), "unknown_field")
        .when(F.col("purpose").isNull(), "no_purpose")
        .when(F.col("safeguard").isNull(), "no_safeguard")
        .otherwise("ok")
    )
    register = read_table(spark, data_dir, "processing_register")
    report = register.join(field_counts, ["dataset", "field_path"], "full").withColumn(
        "finding", finding
    )
    return publish(
        report,
        f"{resolve_output_dir(spark, out_dir, 'processing_register_report')}/register_report",
    )


def message_minimization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a new message archive containing only the fields with a registered processing purpose."""
    required_paths = get_required_leaves(
        read_table(spark, data_dir, "processing_register")
    )
    minimized = minimize(read_messages(spark, data_dir), required_paths)
    path = f"{resolve_output_dir(spark, out_dir, 'message_minimization')}/minimized_messages"
    return publish(minimized, path).drop("msg_ts")


def get_required_leaves(register: DataFrame) -> set[str]:
    """Collect the message leaf paths that have a registered purpose. The result size is bounded by the schema."""
    entries_with_purpose = register.filter(
        "dataset = 'profile_messages' and purpose is not null"
    )
    return set(
        entries_with_purpose.filter(F.col("field_path").isin(*LEAF_PATHS))
        .agg(F.collect_set("field_path"))
        .first()[0]
    )


def minimize(messages: DataFrame, required_paths: set[str]) -> DataFrame:
    """Re-serialize each JSON object message with only the fields in `required_paths`, and report the removed fields."""
    presence_flags = {path: field(path).isNotNull() for path in LEAF_PATHS}
    removal_flags = {
        path: is_present
        for path, is_present in presence_flags.items()
        if path not in required_paths
    }
    parsed = parse(messages).filter(F.col("profile").isNotNull())
    return parsed.select(
        *POSITION_COLUMNS,
        "msg_ts",
        count_true(*(presence_flags[path] for path in sorted(required_paths))).alias(
            "kept_values"
        ),
        count_true(*removal_flags.values()).alias("removed_values"),
        concat_matching_names(removal_flags).alias("removed_fields"),
        F.to_json(_project_profile(prune_schema(PROFILE, required_paths))).alias(
            "minimized"
        ),
    ).distinct()


def _project_profile(schema: StructType, prefix: str = "") -> Column:
    """Project the `profile` column onto the fields of `schema`."""

    def project_field(name: str) -> Column:
        data_type = schema[name].dataType
        return (
            _project_profile(data_type, f"{prefix}{name}.")
            if isinstance(data_type, StructType)
            else field(prefix + name)
        )

    return F.struct(*(project_field(name).alias(name) for name in schema.names))


def _count_message_fields(messages: DataFrame) -> DataFrame:
    # Encode field presence as a bitmask so deduplicating messages shuffles only one bit per leaf field.
    bitmask_expr = " + ".join(
        f"if(profile.{path} is null, 0L, {1 << i}L)"
        for i, path in enumerate(LEAF_PATHS)
    )
    presence_masks = (
        parse(messages)
        .select(*POSITION_COLUMNS, F.expr(bitmask_expr).alias("bits"))
        .distinct()
    )
    count_exprs = {
        path: F.expr(f"count_if(getbit(bits, {i}) = 1)")
        for i, path in enumerate(LEAF_PATHS)
    }
    return _count_per_field(presence_masks, count_exprs)


def _count_per_field(df: DataFrame, count_exprs: dict[str, Column]) -> DataFrame:
    field_counts = df.agg(
        F.map_from_arrays(
            F.lit(list(count_exprs)), F.array(*count_exprs.values())
        ).alias("counts")
    )
    return field_counts.select(
        F.explode_outer("counts").alias("field_path", "records_holding")
    )
