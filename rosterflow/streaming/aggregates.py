"""The stream that fills the three aggregate collections, and a drill of its recovery."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.functions.numbers import total
from rosterflow.operators.aggregates import AGGREGATE_INPUTS, merge_aggregates
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.sinks.collections import CollectionsSink, build_batch_documents
from rosterflow.streaming.repeats import run_deduplicated_stream
from rosterflow.streaming.runner import BatchWriter


class DrillCrash(RuntimeError):
    """The failure that the recovery drill brings about on purpose."""


def aggregate_store_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the three aggregate collections, and return them merged over all batches."""
    return keep_collections(
        spark, build_replay_config(spark, data_dir, out_dir, "aggregate_store_stream")
    )


def keep_collections(spark: SparkSession, config: Config) -> DataFrame:
    """Append each micro-batch's three results to the collections, counting every message once."""
    collections = CollectionsSink(spark, config.out_dir)
    _run_collections_stream(spark, config, collections.append)
    return merge_aggregates(collections.read())


def aggregate_replay_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crash_batch: int = 1,
    crash_after_writes: int = 1,
) -> DataFrame:
    """Drill the recovery: crash one batch between its three writes, restart, and total the collections.

    The totals must be those of an unbroken run, whichever batch crashes and however far it got.
    """
    config = build_replay_config(spark, data_dir, out_dir, "aggregate_replay_recovery")
    crash_between_writes(spark, config, crash_batch, crash_after_writes)
    collections = CollectionsSink(spark, config.out_dir)
    _run_collections_stream(spark, config, collections.append)
    return union_by_name(*collections.read()).agg(
        total("age_count").alias("age_count"),
        total("age_sum").alias("age_sum"),
        total("user_count").alias("nationality_total"),
        total("domain_count").alias("domain_total"),
        F.count_distinct("nat").alias("nationalities"),
        F.count_distinct("email_domain").alias("domains"),
    )


def crash_between_writes(
    spark: SparkSession, config: Config, crash_batch: int, writes: int
) -> None:
    """Run the collections' stream until `crash_batch` has made only `writes` of its writes, and leave it so.

    Raises if messages were streamed without reaching that batch, since nothing would then have been drilled.
    """
    collections = CollectionsSink(spark, config.out_dir)
    survivors = []

    def write(profiles: DataFrame, batch_id: int) -> None:
        if batch_id != crash_batch:
            collections.append(profiles, batch_id)
            survivors.append(batch_id)
            return
        for name, documents in list(
            build_batch_documents(profiles, batch_id)._asdict().items()
        )[:writes]:
            collections.append_to(name, documents, batch_id)
        raise DrillCrash(
            f"recovery drill: batch {batch_id} crashes after {writes} of its writes"
        )

    try:
        _run_collections_stream(spark, config, write)
    except StreamingQueryException as failure:
        if DrillCrash.__name__ not in str(failure):
            raise
        return
    if survivors and not config.topic.read(spark).isEmpty():
        raise ValueError(
            f"no batch crashed: batches {survivors[0]} to {survivors[-1]} ran, but not {crash_batch}"
        )


def _run_collections_stream(
    spark: SparkSession, config: Config, write: BatchWriter
) -> None:
    profiles = get_accepted_deliveries(config.topic.stream(spark), *AGGREGATE_INPUTS)
    run_deduplicated_stream(profiles, write, config, "collections")
