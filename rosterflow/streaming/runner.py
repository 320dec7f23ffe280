"""Run a checkpointed streaming query with a `foreachBatch` writer."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterflow.config import Config
from rosterflow.session import session_settings
from rosterflow.sinks.folders import HadoopDirectory

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]
QueryMonitor = Callable[[StreamingQuery], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_WATCH_SECONDS = 5.0
_STOP_SECONDS = 0.01


def run_stream(
    rows: DataFrame,
    write_batch: BatchWriter,
    config: Config,
    name: str,
    watch: QueryMonitor | None = None,
) -> None:
    """Stream `rows` to `write_batch`, resuming from the checkpoint `name` and running until the schedule ends.

    An error in `write_batch` propagates and leaves its batch uncommitted; the next run replays that
    batch with the same ID. `watch` is called with the query every few seconds and once after it terminates.
    """
    spark = rows.sparkSession
    batch_counter = _BatchCounter(write_batch)
    checkpoint_dir = f"{config.progress_dir}/{name}"
    interval_seconds = config.schedule.interval_seconds
    stop_after = config.schedule.stop_after
    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )
    with session_settings(spark, _stream_settings(spark, checkpoint_dir)):
        query = writer.foreachBatch(batch_counter.write).start()
    try:
        while not query.awaitTermination(
            _WATCH_SECONDS if stop_after is None else _STOP_SECONDS
        ):
            if stop_after is not None and batch_counter.committed(query, stop_after):
                break
            if watch:
                watch(query)
    finally:
        query.stop()
        if watch:
            watch(query)


class _BatchCounter:
    def __init__(self, write_batch: BatchWriter) -> None:
        self._write_batch = write_batch
        self._written = 0
        self._last_id = -1

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for streams, but the writers run regular batch queries.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            try:
                self._write_batch(batch, batch_id)
            except Exception as error:
                # The error message may contain profile data, so log only the exception type here.
                log.error("batch %d failed: %s", batch_id, type(error).__name__)
                raise
        log.info("batch %d written", batch_id)
        self._last_id = batch_id
        self._written += 1

    def committed(self, query: StreamingQuery, target_count: int) -> bool:
        if self._written != target_count:
            return self._written > target_count
        progress = query.lastProgress
        return progress is not None and progress.batchId >= self._last_id


def _stream_settings(spark: SparkSession, progress_dir: str) -> dict[str, str]:
    """Return settings that select the FileSystem-based checkpoint manager on mounted disks, unless one is configured.

    On a mounted disk, Spark's default checkpoint file manager spawns several shell commands per rename.
    """
    conf_key = "spark.sql.streaming.checkpointFileManagerClass"
    if (
        spark.conf.get(conf_key, None) is None
        and HadoopDirectory(spark, progress_dir).is_mounted()
    ):
        return {
            conf_key: f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        }
    return {}
