"""The main stream, which writes the topic to the profile store, the aggregate collections and the quarantine."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, Schedule, build_replay_config
from rosterflow.functions.text import data_subject_key
from rosterflow.operators.aggregates import merge_aggregates
from rosterflow.operators.frames import union_by_name, union_with_source
from rosterflow.operators.profiles import get_quarantine_records, validate_deliveries
from rosterflow.operators.subjects import find_messages_to_erase, get_erasure_requests
from rosterflow.plans.ingest.producer import publish_fetched
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.session import cached, resolve_output_dir, run_together
from rosterflow.sinks.collections import CollectionsSink, Dashboard
from rosterflow.sinks.connectors import (
    ParquetCollections,
    ParquetServingTable,
    ServingTable,
)
from rosterflow.sinks.profile_store import ProfileStore, get_latest_profiles
from rosterflow.sinks.quarantine import open_quarantine_table
from rosterflow.sinks.tables import run_deletions_concurrently
from rosterflow.sources.tables import read_validated_table
from rosterflow.sources.topic import TOPIC_NAME, FolderTopic, with_rate_limit, replay
from rosterflow.streaming.repeats import run_deduplicated_stream
from rosterflow.streaming.runner import QueryMonitor

# Name of the observation that reports each micro-batch's number of `deliveries` from the topic.
INPUT_METRICS = "topic"


@dataclass
class SinkMetrics:
    """Metrics collected by the sinks: `messages` and `rejected` counts per batch, and each failed sink's error type."""

    screened: dict[int, Row] = field(default_factory=dict)
    failures: list[str] = field(default_factory=list)


class MainStreamSinks:
    """The main stream's sinks under one output directory, and their mirrors. Missing sinks are created."""

    def __init__(
        self, spark: SparkSession, config: Config, metrics: SinkMetrics | None = None
    ) -> None:
        self._spark = spark
        self._config = config
        self._notes = metrics
        self._serving_tables = [
            mirror for mirror in config.mirrors if isinstance(mirror, ServingTable)
        ]
        self.store = ProfileStore(
            spark, config.out_dir, indexed=bool(self._serving_tables)
        )
        self.collections = CollectionsSink(spark, config.out_dir)
        self.quarantine = open_quarantine_table(spark, config.out_dir)
        for mirror in config.mirrors:
            mirror.prepare(spark)

    def seed(self, stored_profiles: DataFrame) -> None:
        """Seed the store and its serving tables with the given profiles if the store is new."""
        if self.store.table.is_new():
            for table in self._serving_tables:
                table.apply(stored_profiles.withColumn("deleted", F.lit(False)))
            self.store.seed(stored_profiles)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a cached micro-batch of validated messages and erasure requests to all sinks. Raise if any sink fails."""
        if self._config.requests and self._config.schedule.purges_before(batch_id):
            self.purge(before=batch_id)
        profiles = batch.filter("accepted")
        other_mirrors = (
            mirror
            for mirror in self._config.mirrors
            if not isinstance(mirror, ServingTable)
        )
        sinks = [
            ("store", partial(self._write_store, batch, batch_id)),
            ("collections", partial(self.collections.append, profiles, batch_id)),
            (
                "quarantine",
                partial(
                    self.quarantine.append, get_quarantine_records(batch), batch_id
                ),
            ),
            *(
                (type(mirror).__name__, partial(mirror.write, profiles, batch_id))
                for mirror in other_mirrors
            ),
        ]
        if self._notes:
            sinks.append(("monitor", partial(self._count, batch, batch_id)))
        run_together(
            batch.sparkSession, *(partial(self._attempt, *sink) for sink in sinks)
        )

    def purge(self, before: int | None = None) -> None:
        """Physically delete erased data subjects from the store and the quarantine. See `BatchTable.purge`."""
        purge_tasks = [
            partial(self.store.purge, before),
            partial(self.quarantine.purge, self._erased, POSITION_COLUMNS, before),
        ]
        if before is None:
            purge_tasks += [
                partial(table.purge, self._spark) for table in self._serving_tables
            ]
        run_deletions_concurrently(self._spark, *purge_tasks)

    def rejected(self) -> DataFrame:
        """Return the quarantined messages, excluding erased ones that have not been purged yet."""
        quarantined = self.quarantine.read()
        return (
            quarantined
            if self.store.erasures.is_new()
            else quarantined.join(
                self._erased(quarantined), list(POSITION_COLUMNS), "anti"
            )
        )

    def summary(self) -> DataFrame:
        """Return the merged collections, the user count and average age per nationality, and the quarantine row count."""
        users_by_nationality = self.store.read(values=["nat", "age"]).groupBy(
            F.col("nat").alias("group_label")
        )
        sink_summaries = {
            "profiles": users_by_nationality.agg(
                F.count("*").alias("n"), F.avg("age").alias("avg_age")
            ),
            "quarantine": self.rejected().agg(
                F.lit("all").alias("group_label"), F.count("*").alias("n")
            ),
        }
        totals = merge_aggregates(self.collections.read()).withColumnRenamed(
            "collection_name", "output_name"
        )
        return union_by_name(totals, union_with_source(sink_summaries, "output_name"))

    def _erased(self, messages: DataFrame) -> DataFrame:
        return find_messages_to_erase(messages, self.store.erasures.read_unmerged())

    def _write_store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the store and copy its merged rows to the serving tables, so late messages and ties resolve identically."""
        profiles = batch.filter("accepted")
        subject_key = data_subject_key("email")
        if self._config.requests:
            self.store.erasures.append(batch.dropna(subset="subject_email"), batch_id)
            subject_key = F.coalesce("subject_email", subject_key)
        if not self._serving_tables:
            self.store.upsert(profiles, batch_id)
            return
        with cached(get_latest_profiles(profiles), lazily=True) as latest_profiles:
            # Build the plan before the upsert, so the batch's rows are read from the cache and not from their new directory.
            changes = self.store.current_state(
                batch, subject_key, pending=latest_profiles
            )
            self.store.upsert(latest_profiles, batch_id, is_merged=True)
            for table in self._serving_tables:
                self._attempt(type(table).__name__, partial(table.apply, changes))

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(
            F.count("accepted").alias("messages"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        self._notes.screened[batch_id] = counts.first()

    def _attempt(self, sink_name: str, write: Callable[[], object]) -> None:
        try:
            write()
        except Exception as error:
            # The error message may contain profile data, so record only the exception type.
            if self._notes:
                self._notes.failures.append(f"{sink_name}: {type(error).__name__}")
            raise


def run_main_stream(
    spark: SparkSession,
    config: Config,
    watch: QueryMonitor | None = None,
    metrics: SinkMetrics | None = None,
) -> MainStreamSinks:
    """Run the main stream with a single checkpoint for the topic, the erasure requests and all sinks.

    This keeps the sinks within one batch of each other. If a request source is configured, erased data
    subjects are purged from the files on the configured schedule, and again once the sources are drained.
    """
    sinks = MainStreamSinks(spark, config, metrics)
    input_stream = validate_deliveries(config.topic.stream(spark)).observe(
        INPUT_METRICS, F.count("*").alias("deliveries")
    )
    if config.requests:
        input_stream = union_by_name(
            input_stream, get_erasure_requests(config.requests.stream(spark))
        )
    run_deduplicated_stream(input_stream, sinks.write, config, "main", watch)
    if config.requests and config.schedule.stop_after is None:
        sinks.purge()
    return sinks


def profile_stream_main(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic through the main stream, stopping and restarting it once, and return a summary of its outputs."""
    config = build_replay_config(spark, data_dir, out_dir, "profile_stream_main")
    run_main_stream(spark, replace(config, schedule=Schedule(stop_after=1)))
    return run_main_stream(spark, config).summary()


def main_stream_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic and the erasure requests through the main stream into a seeded store, and return its outputs.

    The stream is stopped and restarted once, and Parquet directories stand in for the serving databases.
    Erased data subjects are deleted from the store and the quarantine. The collections contain no personal
    identifiers, so their counts still include them.
    """
    config = build_replay_config(spark, data_dir, out_dir, "main_stream_erasure")
    serving_collections = ParquetCollections(f"{config.out_dir}/serving")
    config = replace(
        config,
        requests=replay(spark, data_dir, config.out_dir, "subject_requests"),
        mirrors=(
            ParquetServingTable(f"{config.out_dir}/serving/profiles"),
            serving_collections,
        ),
    )
    MainStreamSinks(spark, config).seed(
        read_validated_table(spark, data_dir, "stored_profiles")
    )
    run_main_stream(spark, replace(config, schedule=Schedule(stop_after=1)))
    sinks = run_main_stream(spark, config)

    record_ref = F.concat_ws(":", *POSITION_COLUMNS).alias("record_ref")
    records_by_sink = {
        "profiles": sinks.store.read(values=["full_name", "street"]).select(
            F.col("email").alias("record_ref"),
            F.col("written_at").alias("recorded_at"),
            "full_name",
            "street",
        ),
        "quarantine": sinks.quarantine.read().select(
            record_ref, F.col("msg_ts").alias("recorded_at")
        ),
    }
    totals = merge_aggregates(serving_collections.read(spark)).toDF(
        "output_name", "record_ref", "n", "avg_age"
    )
    return union_by_name(union_with_source(records_by_sink, "output_name"), totals)


def fetch_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish the fetched profiles, stream them into all sinks, and refresh the dashboard."""
    out_dir = resolve_output_dir(spark, out_dir, "fetch_to_dashboard")
    topic = FolderTopic(f"{out_dir}/{TOPIC_NAME}")
    publish_fetched(spark, data_dir, topic)
    sinks = run_main_stream(
        spark, Config(with_rate_limit(spark, topic), out_dir, f"{out_dir}/progress")
    )
    return Dashboard(spark, out_dir).refresh(sinks.collections.read())
