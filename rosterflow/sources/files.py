"""Readers that build input tables from a deployment's log and checkpoint files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import from_epoch_micros, to_utc_ntz
from rosterflow.operators.frames import union_with_source
from rosterflow.operators.sequences import BlockedOrdering, running_count
from rosterflow.schemas import enforce_schema
from rosterflow.sinks.folders import HadoopDirectory
from rosterflow.sources.tables import TABLE_SCHEMAS
from rosterflow.sources.topic import TOPIC_NAME


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read `log_lines` from a folder with one subfolder of text files per component.

    Lines are numbered in file order, even when a large file is split across several tasks.
    """

    def read_component_logs(component: str) -> DataFrame:
        return spark.read.text(
            f"{log_dir}/{component}", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place_in_split"),
            F.col("value").alias("line_text"),
        )

    components = HadoopDirectory(spark, log_dir).children()
    if not components:
        raise FileNotFoundError(f"{log_dir} holds no logs")
    lines = union_with_source(
        {component: read_component_logs(component) for component in components},
        "component",
    )
    line_ordering = BlockedOrdering(["log_file"], ["place_in_split"], [F.col("split")])
    return enforce_schema(
        running_count(lines, line_ordering, "line_no", F.lit(True)),
        TABLE_SCHEMAS["log_lines"],
    )


def read_kafka_progress(
    spark: SparkSession, checkpoint_dir: str, topic: str = TOPIC_NAME
) -> DataFrame:
    """Read `batch_offsets` from the checkpoint of any Spark stream whose first source is the Kafka `topic`.

    History is limited by the checkpoint retention setting, `spark.sql.streaming.minBatchesToRetain`.
    """
    files = spark.read.text(
        f"{checkpoint_dir}/{{offsets,commits}}", wholetext=True
    ).select(
        F.col("_metadata.file_name").try_cast("long").alias("batch_id"),
        F.col("_metadata.file_path").rlike("/commits/[^/]+$").alias("is_commit"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("written_at"),
        F.split("value", "\n").alias("lines"),
    )
    commits = files.filter("is_commit").select(
        "batch_id", F.col("written_at").alias("committed_at")
    )
    # An offsets file has a version line, a batch metadata line, and one line per source.
    batch_metadata = F.from_json(F.get("lines", 1), "batchTimestampMs long")
    end_offsets = F.try_element_at(
        F.from_json(F.get("lines", 2), "map<string, map<string, long>>"), F.lit(topic)
    )
    offsets = files.filter("not is_commit and batch_id is not null").select(
        "batch_id",
        from_epoch_micros(batch_metadata["batchTimestampMs"] * 1000).alias(
            "planned_at"
        ),
        F.explode(end_offsets).alias("partition", "end_offset"),
    )
    progress = offsets.join(commits, "batch_id", "left").withColumn(
        "msg_partition", F.col("partition").cast("long")
    )
    return enforce_schema(progress, TABLE_SCHEMAS["batch_offsets"])
