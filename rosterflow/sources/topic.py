"""The profile topic, backed by a Kafka broker or a folder of Parquet segments."""

import hashlib
import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from rosterflow.functions.times import epoch_micros, to_utc_ntz
from rosterflow.operators.offsets import is_at_or_after_offsets, is_within_offset_range
from rosterflow.schemas import ENVELOPE, POSITION_COLUMNS, enforce_schema
from rosterflow.session import get_task_slots
from rosterflow.sinks.folders import HadoopDirectory
from rosterflow.sources.tables import TABLE_SCHEMAS, read_table, table_path

TOPIC_NAME = "user_profiles"

REPLAY_BATCHES = 3
_MIN_ROWS_PER_TASK = 1000
_MAX_FILES_PER_CORE = 4

# Computes consumer lag in rows from the source's latest progress report and the number of rows read.
Backlog = Callable[[SourceProgress | None, int], int | None]


class OffsetConflictError(ValueError):
    """The topic already has a different message at the partition and offset being published."""


@dataclass
class _TopicStats:
    files: set[str] = field(default_factory=set)
    rows: int = 0


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of appended Parquet files. `table` names the input table that defines the schema."""

    path: str
    files_per_batch: int = 1000
    table: str = "profile_messages"
    _counted: _TopicStats = field(
        default_factory=_TopicStats, init=False, repr=False, compare=False
    )

    may_repeat: ClassVar[bool] = True

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream the rows, oldest files first, skipping those below their partition's offset in `start_offsets`."""
        # By default, Spark skips a new file whose timestamp is more than a week older than the newest file's.
        reader = spark.readStream.schema(TABLE_SCHEMAS[self.table]).option(
            "maxFileAge", "36500d"
        )
        df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )
        return df.filter(is_at_or_after_offsets(start_offsets or {}))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the folder."""
        return spark.read.schema(TABLE_SCHEMAS[self.table]).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append the messages that aren't already in the topic, creating the folder if it is missing.

        Raises `OffsetConflictError` and writes nothing if any partition and offset already has a different message.
        """
        spark = messages.sparkSession
        messages = enforce_schema(messages, ENVELOPE)
        folder = HadoopDirectory(spark, self.path)
        folder.create()
        if folder.holds("*.parquet"):
            content = F.struct("msg_ts", "msg_key", F.sha2("msg_value", 256))
            existing_df = (
                self.read(spark)
                .filter(is_within_offset_range(messages))
                .select(*POSITION_COLUMNS, content.alias("held"))
            )
            matched_df = messages.select(
                *POSITION_COLUMNS, content.alias("offered")
            ).join(existing_df, list(POSITION_COLUMNS))
            if conflicts := matched_df.filter(
                F.col("offered") != F.col("held")
            ).count():
                raise OffsetConflictError(
                    f"{self.path} holds other messages at {conflicts} of the positions"
                )
            messages = enforce_schema(
                messages.join(existing_df, list(POSITION_COLUMNS), "anti"), ENVELOPE
            )
        messages.write.mode("append").parquet(self.path)

    def backlog(self, spark: SparkSession) -> Backlog:
        """Return a lag function based on the current row count. Only files added since the last call are scanned."""
        if new_files := set(self.read(spark).inputFiles()) - self._counted.files:
            self._counted.rows += (
                spark.read.schema(TABLE_SCHEMAS[self.table])
                .parquet(*map(unquote, new_files))
                .count()
            )
            self._counted.files |= new_files
        total_rows = self._counted.rows
        return lambda progress, rows_read: max(total_rows - rows_read, 0)


@dataclass(frozen=True, kw_only=True)
class SlicedArchive(FolderTopic):
    """Replays an archive with too few files for several micro-batches in slices, as a file stream can't split a file.

    The streaming source is `slice_dir`, a folder of small marker files that each contain a slice ID.
    Each micro-batch reads that slice's rows directly from the archive, so the data is never copied.
    """

    slice_dir: str
    slices: int
    rows_per_slice: int

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream the rows, one slice of every file per micro-batch."""
        markers = (
            spark.readStream.schema("slice long")
            .option("maxFilesPerTrigger", 1)
            .csv(self.slice_dir)
        )
        slice_id = F.least(
            F.expr(f"_metadata.row_index div {self.rows_per_slice:d}"),
            F.lit(self.slices - 1),
        )
        archive = (
            self.read(spark)
            .withColumn("slice", slice_id)
            .filter(is_at_or_after_offsets(start_offsets or {}))
        )
        # Each micro-batch has one marker, which bounds the broadcast size.
        df = archive.join(F.broadcast(markers), "slice").drop("slice")
        num_tasks = min(
            math.ceil(self.rows_per_slice / _MIN_ROWS_PER_TASK), get_task_slots(spark)
        )
        return df.repartition(num_tasks, df.columns[0]) if num_tasks > 1 else df


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath; `options` are passed to it.

    Publishing requires the topic's number of `partitions`: all messages have the same key, so they would
    otherwise land on one partition. Setting it also lets a stream seek directly to its starting offsets.
    """

    servers: str
    name: str = TOPIC_NAME
    partitions: int | None = None
    messages_per_batch: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    may_repeat: ClassVar[bool] = False

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream the messages from the checkpoint, falling back to `start_offsets` or the earliest offsets."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.reader_options(start_offsets))
            .load()
        )
        return from_kafka(records).filter(is_at_or_after_offsets(start_offsets or {}))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the broker retains."""
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages with at-least-once delivery. The broker assigns their offsets."""
        if self.partitions is None:
            raise ValueError(
                "give the topic's number of partitions, so that the messages can be spread over them"
            )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka(messages, self.partitions).write.format("kafka").options(
            **options
        ).mode("append").save()

    def backlog(self, spark: SparkSession) -> Backlog:
        """Return a function giving a micro-batch's lag behind the latest offsets, or None if they weren't reported."""

        def compute_lag(progress: SourceProgress | None, rows_read: int) -> int | None:
            if progress is None or not str(progress.latestOffset).startswith("{"):
                return None
            latest, consumed = (
                json.loads(offsets)[self.name]
                for offsets in (progress.latestOffset, progress.endOffset)
            )
            return sum(
                offset - consumed.get(partition, 0)
                for partition, offset in latest.items()
            )

        return compute_lag

    def reader_options(
        self, start_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Build the reader options. The connector requires offsets for all partitions or none; -2 means earliest."""
        offset_spec = "earliest"
        if start_offsets and self.partitions:
            offset_spec = json.dumps(
                {
                    self.name: {
                        p: start_offsets.get(p, -2) for p in range(self.partitions)
                    }
                }
            )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": offset_spec,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to message envelopes."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        to_utc_ntz(F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def to_kafka(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Convert message envelopes to Kafka connector records. A null `partition` lets Kafka choose the partition."""
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.pmod(F.xxhash64(*POSITION_COLUMNS), F.lit(partitions).cast("long"))
        .cast("int")
        .alias("partition"),
        F.timestamp_micros(epoch_micros(F.col("msg_ts"))).alias("timestamp"),
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    table: str = "profile_messages",
    batches: int = REPLAY_BATCHES,
) -> FolderTopic:
    """Return a topic that replays an archived table in `batches` micro-batches, or more if it is large.

    The table is read in place: file by file or, with too few files, in slices whose markers go under `out_dir`.
    """
    archive = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    num_files = len(archive.inputFiles())
    if num_files >= batches:
        return with_rate_limit(spark, FolderTopic(path, table=table), batches)
    num_rows = archive.count()
    num_slices = batches if num_rows else 1
    marker_dir = HadoopDirectory(spark, f"{out_dir}/slices/{table}")
    # Marker names include the archive version, so that a changed archive is streamed again.
    version = hashlib.sha256(f"{path}:{num_rows}".encode()).hexdigest()[:16]
    for slice_id in range(num_slices):
        if not marker_dir.holds(name := f"{version}-{slice_id}.csv"):
            marker_dir.write_file(name, b"%d\n" % slice_id)
    rows_per_slice = max(math.ceil(num_rows / (batches * max(num_files, 1))), 1)
    return SlicedArchive(
        path,
        table=table,
        slice_dir=marker_dir.path,
        slices=num_slices,
        rows_per_slice=rows_per_slice,
    )


def with_rate_limit(
    spark: SparkSession, topic: FolderTopic, batches: int = REPLAY_BATCHES
) -> FolderTopic:
    """Rate-limit the topic to be read in about `batches` micro-batches, each capped at a few files per core."""
    num_files = len(topic.read(spark).inputFiles())
    max_files = _MAX_FILES_PER_CORE * get_task_slots(spark)
    return FolderTopic(
        topic.path, max(min(math.ceil(num_files / batches), max_files), 1), topic.table
    )
