"""Producer that publishes fetched profiles to the topic as keyed JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.profiles import field, parse
from rosterflow.session import resolve_output_dir
from rosterflow.sources.tables import read_table, repartition_if_needed
from rosterflow.sources.topic import TOPIC_NAME, FolderTopic, Topic

MESSAGE_KEY = "user"

# Blocks of 64 fetches are hashed across this many partitions, since their shared key would skew them all into one.
PARTITIONS = 64

# Profile fields included in the output for each published message.
_RECEIPT_FIELDS = {
    "email": "email",
    "nat": "nat",
    "last_name": "name.last",
    "street_name": "location.street.name",
    "age": "dob.age",
}


def encode(fetched: DataFrame) -> DataFrame:
    """Serialize each fetch as a message; a failed fetch is sent as JSON null.

    The fetch id determines the partition and serves as the offset, so publishing to a folder topic is idempotent.
    """
    return fetched.select(
        F.col("fetch_id").alias("msg_offset"),
        F.pmod(F.xxhash64(F.shiftright("fetch_id", 6)), F.lit(PARTITIONS)).alias(
            "msg_partition"
        ),
        F.lit(TOPIC_NAME).alias("topic"),
        F.lit(MESSAGE_KEY).cast("binary").alias("msg_key"),
        F.coalesce(F.to_json("profile"), F.lit("null"))
        .cast("binary")
        .alias("msg_value"),
        F.col("fetched_at").alias("msg_ts"),
        F.lit(0).alias("ts_type"),
    )


def publish_fetched(spark: SparkSession, data_dir: str, topic: Topic) -> None:
    """Publish every fetched profile to `topic`."""
    topic.publish(
        encode(
            repartition_if_needed(
                read_table(spark, data_dir, "fetched_users"), "fetch_id"
            )
        )
    )


def publish_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every fetched profile to a folder topic, and return the messages as a consumer reads them."""
    topic = FolderTopic(
        f"{resolve_output_dir(spark, out_dir, 'publish_profiles')}/{TOPIC_NAME}"
    )
    publish_fetched(spark, data_dir, topic)
    body = F.col("msg_value").cast("string")
    return parse(topic.read(spark), _RECEIPT_FIELDS.values()).select(
        F.col("msg_offset").alias("fetch_id"),
        "topic",
        F.col("msg_key").cast("string"),
        body,
        (body == "null").alias("is_null_body"),
        *(field(path).alias(name) for name, path in _RECEIPT_FIELDS.items()),
    )
