"""Snapshot a running deployment into a data folder for the batch jobs to analyze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import Config
from rosterflow.functions.times import to_utc_ntz
from rosterflow.plans.dashboard.collections import DOCUMENT_TABLES
from rosterflow.schemas import enforce_schema
from rosterflow.session import run_together
from rosterflow.sinks.collections import CollectionsSink
from rosterflow.sinks.connectors import ServingTable
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sources.files import read_kafka_progress, read_log_files
from rosterflow.sources.tables import TABLE_SCHEMAS, table_path
from rosterflow.sources.topic import KafkaTopic


def write_snapshot(
    spark: SparkSession,
    config: Config,
    data_dir: str,
    log_dir: str | None = None,
    use_mirrors: bool = False,
) -> None:
    """Write the topic, profile store and collections to `data_dir`, which must not already contain these tables.

    Includes the main stream's checkpointed offsets if it reads from Kafka, and the logs if `log_dir` is given.
    With `use_mirrors`, reads the serving mirrors instead of the files, so that checks see the data served to users.
    """
    documents, profiles = (
        CollectionsSink(spark, config.out_dir).read(),
        ProfileStore(spark, config.out_dir).read(),
    )
    for mirror in config.mirrors if use_mirrors else ():
        if isinstance(mirror, ServingTable):
            profiles = mirror.read(spark).withColumn(
                "written_at", to_utc_ntz(F.current_timestamp())
            )
        else:
            documents = mirror.read(spark)
    # List the outputs before the topic, so that the topic snapshot includes every message they reflect.
    tables = {
        "stored_profiles": profiles,
        **{
            table.name: _as_documents(df)
            for table, df in zip(DOCUMENT_TABLES, documents)
        },
    }
    if isinstance(config.topic, KafkaTopic):
        tables["batch_offsets"] = read_kafka_progress(
            spark, f"{config.progress_dir}/main", config.topic.name
        )
    if log_dir is not None:
        tables["log_lines"] = read_log_files(spark, log_dir)
    tables["profile_messages"] = config.topic.read(spark)

    def write_table(name: str) -> None:
        enforce_schema(tables[name], TABLE_SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )

    run_together(spark, *(partial(write_table, name) for name in tables))


def _as_documents(df: DataFrame) -> DataFrame:
    """Add `doc_id` and `written_at`. Any unique ID works, as the collections keep only a batch's last attempt."""
    now = to_utc_ntz(F.current_timestamp())
    return df.withColumns(
        {"doc_id": F.monotonically_increasing_id(), "written_at": now}
    )
