"""Apply a stream of erasure requests to the profile store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config, build_replay_config
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.operators.subjects import get_erasure_requests
from rosterflow.schemas import FLAT_COLUMNS
from rosterflow.session import cached, run_together
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sources.topic import FolderTopic, replay
from rosterflow.streaming.runner import run_stream


def stream_erasure_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream profiles and erasure requests into one store, so that late messages cannot restore an erased profile."""
    config = build_replay_config(spark, data_dir, out_dir, "stream_erasure_filter")
    return keep_erased_out(
        spark, config, replay(spark, data_dir, config.out_dir, "subject_requests")
    )


def keep_erased_out(
    spark: SparkSession, config: Config, requests: FolderTopic
) -> DataFrame:
    """Upsert profiles and apply erasure requests as they arrive, and return the stored profiles.

    A request deletes the stored profile and is retained as a tombstone to suppress late messages. A
    message sent after the request is stored again. Both streams share one checkpoint. Micro-batch
    writes read no tables; files are purged on the configured schedule and once the streams are drained.
    """
    store = ProfileStore(spark, config.out_dir)
    is_request = F.col("subject_email").isNotNull()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if config.schedule.purges_before(batch_id):
            store.purge(before=batch_id)
        with cached(batch):
            run_together(
                spark,
                partial(store.upsert, batch.filter(~is_request), batch_id),
                partial(store.erasures.append, batch.filter(is_request), batch_id),
            )

    profiles = get_accepted_deliveries(config.topic.stream(spark), *FLAT_COLUMNS)
    run_stream(
        union_by_name(profiles, get_erasure_requests(requests.stream(spark))),
        write_batch,
        config,
        "erasure",
    )
    if config.schedule.stop_after is None:
        store.purge()
    return store.read().select(*FLAT_COLUMNS, F.col("written_at").alias("msg_ts"))
