"""Health metrics and alerting for the main stream."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from queue import SimpleQueue

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress

from rosterflow.config import Config, build_replay_config
from rosterflow.functions.numbers import total
from rosterflow.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_struct
from rosterflow.sinks.tables import BatchTable
from rosterflow.sources.topic import Backlog
from rosterflow.streaming.main import (
    INPUT_METRICS,
    MainStreamSinks,
    SinkMetrics,
    run_main_stream,
)
from rosterflow.streaming.windows import MAX_REJECT_RATE

log = logging.getLogger(__name__)

_METRICS_SCHEMA = build_struct(
    batch_id=LONG,
    started_at=TIMESTAMP,
    input_rows=LONG,
    messages=LONG,
    rejected=LONG,
    duration_ms=LONG,
    sink_ms=LONG,
    rows_per_second=DOUBLE,
    backlog_rows=LONG,
    sink_error=TEXT,
    alerts=TEXT,
)


@dataclass(frozen=True)
class Limits:
    """Alert thresholds for a micro-batch. A batch should finish before the next dashboard refresh."""

    batch_seconds: float = 60
    backlog_batches: float = 10
    reject_share: float = MAX_REJECT_RATE


DEFAULT_THRESHOLDS = Limits()


class _ProgressBuffer(StreamingQueryListener):
    """Buffers progress reports in an unbounded queue, so none are lost if the monitor falls behind."""

    def __init__(self) -> None:
        self._waiting: SimpleQueue[StreamingQueryProgress] = SimpleQueue()

    def take(self) -> list[StreamingQueryProgress]:
        return [self._waiting.get() for _ in range(self._waiting.qsize())]

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._waiting.put(event.progress)

    def onQueryStarted(self, event: object) -> None:
        """No-op: start events carry no metrics."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: the monitor detects termination from the query itself."""


class HealthMonitor:
    """Records the main stream's progress in a metrics table with one row per micro-batch, and logs alerts.

    The table stores counts, timings and error types, but no text that could contain message data.
    """

    def __init__(
        self, spark: SparkSession, config: Config, limits: Limits = DEFAULT_THRESHOLDS
    ) -> None:
        self._spark = spark
        self._config = config
        self._reports = _ProgressBuffer()
        self._notes = SinkMetrics()
        self._limits = limits
        self._table = BatchTable(
            spark, f"{config.out_dir}/stream_health", _METRICS_SCHEMA
        )
        self._last_batch, self._rows_read = -1, 0
        if not self._table.is_new():
            successful_batches = self._table.read().filter(F.col("sink_error").isNull())
            prior_progress = successful_batches.agg(
                F.coalesce(F.max("batch_id"), F.lit(-1)), total("input_rows")
            )
            self._last_batch, self._rows_read = prior_progress.first()

    def read(self) -> DataFrame:
        """Return all metrics. A failed batch has one row for the failure and another once its replay succeeds."""
        return self._table.read()

    def run(self) -> MainStreamSinks:
        """Run the main stream with this monitor attached."""
        self._spark.streams.addListener(self._reports)
        try:
            return run_main_stream(self._spark, self._config, self._watch, self._notes)
        finally:
            self._spark.streams.removeListener(self._reports)

    def _watch(self, query: StreamingQuery) -> None:
        """Record the micro-batches completed since the last call, and any error that terminated the query."""
        # Listeners are notified asynchronously, so read the final reports directly from the query.
        reports = self._reports.take() + (
            [] if query.isActive else query.recentProgress
        )
        new_reports = (
            report
            for report in reports
            if str(report.runId) == query.runId and report.batchId > self._last_batch
        )
        committed_reports = {
            report.batchId: report
            for report in new_reports
            if "commitOffsets" in report.durationMs
        }
        error = query.exception()
        if not committed_reports and error is None:
            return
        get_backlog = self._config.topic.backlog(self._spark)
        records = [
            self._reading(committed_reports[batch_id], get_backlog)
            for batch_id in sorted(committed_reports)
        ]
        if error is not None:
            records.append(self._failure(error, get_backlog))
        for record in records:
            if record["alerts"]:
                log.warning("batch %s: %s", record["batch_id"], record["alerts"])
        rows = F.array(
            *(
                F.struct(*(_literal(record, field.name) for field in _METRICS_SCHEMA))
                for record in records
            )
        )
        self._table.append(
            self._spark.range(0, 1, 1, 1).select(F.inline(rows)),
            self._table.last_batch() + 1,
        )

    def _reading(self, progress: StreamingQueryProgress, get_backlog: Backlog) -> dict:
        # A batch containing only erasure requests has no observed metrics for the topic.
        input_rows = getattr(
            progress.observedMetrics.get(INPUT_METRICS), "deliveries", 0
        )
        self._last_batch = progress.batchId
        self._rows_read += input_rows
        validation_counts = self._notes.screened.pop(progress.batchId)
        backlog_rows = get_backlog(progress.sources[0], self._rows_read)
        alerts = {
            "backlog": (backlog_rows or 0)
            > self._limits.backlog_batches * max(input_rows, 1),
            "rejects": validation_counts.rejected
            > self._limits.reject_share * validation_counts.messages,
            "slow_batch": progress.batchDuration > self._limits.batch_seconds * 1000,
        }
        return {
            "batch_id": progress.batchId,
            "started_at": progress.timestamp.removesuffix("Z"),
            "input_rows": input_rows,
            "messages": validation_counts.messages,
            "rejected": validation_counts.rejected,
            "duration_ms": progress.batchDuration,
            "sink_ms": progress.durationMs["addBatch"],
            "rows_per_second": 1000 * input_rows / max(progress.batchDuration, 1),
            "backlog_rows": backlog_rows,
            "alerts": ",".join(name for name, triggered in alerts.items() if triggered),
        }

    def _failure(self, error: Exception, get_backlog: Backlog) -> dict:
        return {
            "batch_id": self._last_batch + 1,
            "started_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            "backlog_rows": get_backlog(None, self._rows_read),
            "sink_error": ", ".join(sorted(self._notes.failures))
            or type(error).__name__,
            "alerts": "sink_error",
        }


def live_stream_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic through the main stream and report throughput, duration, backlog and alerts per micro-batch."""
    return keep_health(
        spark, build_replay_config(spark, data_dir, out_dir, "live_stream_health")
    )


def keep_health(
    spark: SparkSession, config: Config, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the main stream with a health monitor and return the recorded metrics."""
    monitor = HealthMonitor(spark, config, limits)
    monitor.run()
    return monitor.read()


def _literal(record: dict, field_name: str) -> Column:
    return (
        F.lit(record.get(field_name))
        .cast(_METRICS_SCHEMA[field_name].dataType)
        .alias(field_name)
    )
