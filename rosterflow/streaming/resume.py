"""Resume a topic from a stopped consumer's offsets table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.operators.batches import get_partition_progress, with_batch
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup
from rosterflow.operators.offsets import collect_start_offsets
from rosterflow.operators.profiles import flat, is_complete, parse_profile_fields
from rosterflow.schemas import BOOLEAN, LONG, POSITION_COLUMNS, TEXT, build_struct
from rosterflow.session import cached, run_together
from rosterflow.sinks.tables import BatchTable
from rosterflow.sources.tables import read_table
from rosterflow.streaming.runner import run_stream

_DELIVERED_SCHEMA = build_struct(
    msg_partition=LONG,
    msg_offset=LONG,
    replayed_batch_id=LONG,
    accepted=BOOLEAN,
    email=TEXT,
    full_name=TEXT,
)
_POSITIONS_SCHEMA = build_struct(msg_partition=LONG, next_offset=LONG)


def stream_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay a stopped consumer's uncommitted batches, then deliver the rest of the topic."""
    config = build_replay_config(spark, data_dir, out_dir, "stream_resume")
    return resume(spark, config, read_table(spark, data_dir, "batch_offsets"))


def resume(spark: SparkSession, config: Config, batch_offsets: DataFrame) -> DataFrame:
    """Stream every message at or above its partition's committed offset into the `delivered` table.

    `replayed_batch_id` identifies the uncommitted batch that had already read a message. The
    `positions` table stores each partition's next offset, and a restart does not redeliver messages.
    The committed offsets are passed to the source as starting offsets, so it skips earlier messages.
    """
    delivered = BatchTable(
        spark,
        f"{config.out_dir}/delivered",
        _DELIVERED_SCHEMA,
        merge=lambda df: df.distinct(),
    )
    positions = BatchTable(spark, f"{config.out_dir}/positions", _POSITIONS_SCHEMA)
    committed_offsets = get_partition_progress(batch_offsets).selectExpr(
        "msg_partition", "committed_offset as next_offset"
    )
    offset_lookup = Lookup.of(committed_offsets.dropna())
    # A batch that extends past a partition's committed offset cannot have been committed for that partition.
    uncommitted_batches = batch_offsets.filter(F.col("committed_at").isNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            messages = with_batch(batch, uncommitted_batches).withColumnRenamed(
                "batch_id", "replayed_batch_id"
            )
            next_offsets = batch.select(
                "msg_partition", (F.col("msg_offset") + 1).alias("next_offset")
            )
            all_offsets = union_by_name(
                next_offsets, offset_lookup.rows, positions.read(before=batch_id)
            )
            max_offsets = all_offsets.groupBy("msg_partition").agg(
                F.max("next_offset").alias("next_offset")
            )
            run_together(
                spark,
                partial(delivered.append, messages, batch_id),
                partial(positions.replace, max_offsets, batch_id),
            )

    stream = config.topic.stream(
        spark, collect_start_offsets(offset_lookup.rows)
    ).alias("message")
    start_offsets = offset_lookup.hinted().alias("start")
    is_committed = F.expr(
        "message.msg_partition = start.msg_partition and msg_offset < next_offset"
    )
    profile_columns = ("email", "full_name")
    pending = parse_profile_fields(
        stream.join(start_offsets, is_committed, "anti"), profile_columns
    ).select(
        *POSITION_COLUMNS,
        is_complete().alias("accepted"),
        *(F.when(is_complete(), flat(name)).alias(name) for name in profile_columns),
    )
    run_stream(pending, write_batch, config, "resume")
    return delivered.read()
