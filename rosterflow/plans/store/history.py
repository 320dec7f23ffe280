"""Profile history (SCD Type 2), including the versions that upserts overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.profiles import get_accepted_messages
from rosterflow.operators.sequences import (
    order_by_send_time,
    running_count,
    with_previous,
)
from rosterflow.schemas import FLAT_COLUMNS, SEND_ORDER, VALUE_COLUMNS
from rosterflow.session import materialize, resolve_output_dir
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_messages


def profile_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each profile with its `valid_from` and `valid_to` timestamps."""
    history = build_version_history(
        get_accepted_messages(read_messages(spark, data_dir), *FLAT_COLUMNS)
    )
    return publish(
        history,
        f"{resolve_output_dir(spark, out_dir, 'profile_history')}/profile_history",
    )


def build_version_history(profiles: DataFrame) -> DataFrame:
    """Collapse an email's consecutive messages with equal values into one version. `valid_to` is null if current."""
    ordering = order_by_send_time("email")
    values = F.struct(*VALUE_COLUMNS)
    new_values = F.when(~values.eqNullSafe(F.col("previous")), values).alias(
        "new_values"
    )
    with_changes = materialize(
        with_previous(profiles, ordering, VALUE_COLUMNS).select(
            "email", *SEND_ORDER, new_values
        )
    )
    versioned = running_count(
        with_changes, ordering, "number", F.col("new_values").isNotNull()
    )

    # Emit each message for its own version. If it starts a new version, emit a second row to close the previous one.
    version_events = versioned.withColumn(
        "ends", F.explode(F.lit([False, True]))
    ).filter("not ends or (new_values is not null and number > 1)")
    closes_previous = F.col("ends")
    versions = version_events.groupBy(
        "email", (F.col("number") - closes_previous.cast("int")).alias("version_no")
    ).agg(
        F.first(F.when(~closes_previous, F.col("new_values")), ignorenulls=True).alias(
            "values"
        ),
        F.min(F.when(~closes_previous, F.col("msg_ts"))).alias("valid_from"),
        F.min(F.when(closes_previous, F.col("msg_ts"))).alias("valid_to"),
        F.count_if(~closes_previous).alias("messages"),
    )
    return versions.select("*", "values.*").select(
        *FLAT_COLUMNS, "version_no", "valid_from", "valid_to", "messages"
    )
