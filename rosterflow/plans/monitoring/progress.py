"""Batch and partition metrics derived from the consumer's checkpointed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.times import millis_between
from rosterflow.operators.batches import (
    get_batch_states,
    find_lost_batches,
    get_partition_progress,
    filter_uncommitted,
    with_batch,
)
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.operators.offsets import is_at_or_after_offsets, collect_start_offsets
from rosterflow.operators.profiles import (
    get_accepted_messages,
    flat,
    is_complete,
    parse_profile_fields,
)
from rosterflow.operators.sequences import order_by_counter, running_max, with_previous
from rosterflow.schemas import POSITION_COLUMNS, SEND_ORDER
from rosterflow.session import materialize, resolve_output_dir, run_together
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_messages, read_positions, read_table

# Flattened columns that are derived or cast, so they can be null even in a profile that passed validation.
MONITORED_COLUMNS = ("full_name", "age", "street", "postcode", "timezone")

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 2000


def batch_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected message counts and monitored-column null counts for each recorded batch."""
    flags = {
        "accepted": is_complete(),
        "rejected": ~is_complete(),
        **{
            f"null_{name}": is_complete() & flat(name).isNull()
            for name in MONITORED_COLUMNS
        },
    }
    parsed = parse_profile_fields(read_messages(spark, data_dir), MONITORED_COLUMNS)
    flagged = materialize(
        parsed.select(
            *POSITION_COLUMNS, *(flag.alias(name) for name, flag in flags.items())
        ).distinct()
    )
    progress = read_table(spark, data_dir, "batch_offsets")
    counts = (
        with_batch(flagged, progress)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("messages"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    metrics = counts.join(get_batch_states(progress), "batch_id", "right").fillna(0)
    return publish(
        metrics, f"{resolve_output_dir(spark, out_dir, 'batch_metrics')}/batch_metrics"
    )


def batch_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets read, duration and preceding consumer idle time for each recorded batch.

    A consumer that is never idle can't keep up. A partition's start offset is unknown in the first
    batch it appears in, so it does not contribute to that batch's `offsets_read`.
    """
    progress = read_table(spark, data_dir, "batch_offsets")
    end_offset = F.col("end_offset")
    offset_ranges = running_max(
        progress,
        order_by_counter(["msg_partition"], "batch_id"),
        "start_offset",
        end_offset,
        own_row=False,
    )
    batches = offset_ranges.groupBy("batch_id").agg(
        F.min("planned_at").alias("planned_at"),
        F.when(F.count("committed_at") == F.count("*"), F.max("committed_at")).alias(
            "committed_at"
        ),
        F.sum(F.greatest(end_offset - F.col("start_offset"), F.lit(0))).alias(
            "offsets_read"
        ),
    )
    duration_ms = millis_between(F.col("planned_at"), F.col("committed_at"))
    return with_previous(
        batches, order_by_counter([], "batch_id"), ["committed_at"]
    ).select(
        *batches.columns,
        duration_ms.alias("duration_ms"),
        F.when(duration_ms > 0, F.col("offsets_read") / duration_ms * 1000).alias(
            "offsets_per_second"
        ),
        millis_between(F.col("previous.committed_at"), F.col("planned_at")).alias(
            "idle_ms"
        ),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag per partition, in messages and bytes past the committed offset.

    The offset filter is pushed down to the scan, so payloads are read only from row groups with pending messages.
    """
    progress = Lookup.of(
        get_partition_progress(read_table(spark, data_dir, "batch_offsets"))
    )
    deliveries = read_table(spark, data_dir, "profile_messages").select(
        *POSITION_COLUMNS, "msg_ts", F.octet_length("msg_value").alias("value_bytes")
    )
    committed_offsets = collect_start_offsets(
        progress.rows.select("msg_partition", "committed_offset")
    )
    pending = filter_uncommitted(
        deliveries.filter(is_at_or_after_offsets(committed_offsets)), progress
    ).distinct()
    end_offsets = deliveries.select(
        "msg_partition", (F.col("msg_offset") + 1).alias("end_offset")
    )
    return (
        union_by_name(progress.rows, end_offsets, pending)
        .groupBy("msg_partition")
        .agg(
            F.max("committed_offset").alias("committed_offset"),
            F.max("planned_offset").alias("planned_offset"),
            F.max("end_offset").alias("topic_end_offset"),
            F.count("msg_offset").alias("pending_messages"),
            total("value_bytes").alias("pending_bytes"),
            F.min("msg_ts").alias("oldest_pending_ts"),
        )
    )


def approx_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of the latency from message send to batch commit."""
    batched_messages = with_batch(
        read_positions(spark, data_dir), read_table(spark, data_dir, "batch_offsets")
    )
    delay_ms = millis_between(F.col("msg_ts"), F.col("committed_at"))
    percentiles = F.percentile_approx(delay_ms, [0.5, 0.95, 0.99], _DELAY_ACCURACY)
    return (
        batched_messages.dropna(subset="committed_at")
        .groupBy(F.to_date("msg_ts").alias("msg_date"))
        .agg(
            F.count("*").alias("messages"),
            F.max(delay_ms).alias("max_ms"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def lost_batch_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles from committed batches for which the store logged only failed writes.

    `needs_rewrite` flags profiles that no later message has superseded and that are still missing from the store.
    """
    progress = read_table(spark, data_dir, "batch_offsets")
    lost_batches, profiles = run_together(
        spark,
        lambda: Lookup.of(
            find_lost_batches(read_table(spark, data_dir, "log_lines"), progress)
        ),
        lambda: materialize(
            get_accepted_messages(read_messages(spark, data_dir), "email")
        ),
    )
    unwritten = lookup_join(
        with_batch(profiles, progress),
        lost_batches,
        ["batch_id"],
        POSITION_COLUMNS,
        "semi",
        costly=True,
    )
    latest = greatest_per_key(profiles, ["email"], SEND_ORDER).select(
        *POSITION_COLUMNS, F.lit(True).alias("is_latest")
    )
    return unwritten.join(latest, list(POSITION_COLUMNS), "left").select(
        *POSITION_COLUMNS,
        "batch_id",
        "email",
        F.col("is_latest").isNotNull().alias("needs_rewrite"),
    )
