"""End-to-end pipeline metrics, from the fetcher to the consumer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.logs import get_error_lines
from rosterflow.operators.profiles import is_complete, parse_profile_fields
from rosterflow.schemas import SEND_ORDER
from rosterflow.sources.tables import read_fetched, read_messages, read_table


def daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and failure counts for each pipeline stage, to help locate the source of an incident."""
    # Reading one small leaf field is enough to check whether a fetch has a profile.
    fetches = read_fetched(spark, data_dir, ["nat"])
    messages = parse_profile_fields(read_messages(spark, data_dir), ()).select(
        *SEND_ORDER, is_complete().alias("accepted")
    )
    batches = (
        read_table(spark, data_dir, "batch_offsets")
        .groupBy("batch_id")
        .agg(
            F.min("planned_at").alias("planned_at"),
            F.some(F.col("committed_at").isNull()).alias("is_open"),
        )
    )
    match_all = F.lit(True)
    daily_counts = union_by_name(
        _count_per_day(
            fetches, "fetched_at", fetches=match_all, failed_fetches=F.isnull("profile")
        ),
        _count_per_day(
            messages.distinct(),
            "msg_ts",
            messages=match_all,
            rejected_messages=~F.col("accepted"),
        ),
        _count_per_day(
            batches,
            "planned_at",
            batches=match_all,
            uncommitted_batches=F.col("is_open"),
        ),
        _count_per_day(
            get_error_lines(read_table(spark, data_dir, "log_lines")),
            "logged_at",
            logged_errors=match_all,
        ),
    )
    return daily_counts.groupBy("flow_date").agg(
        *(total(name).alias(name) for name in daily_counts.columns[1:])
    )


def _count_per_day(
    df: DataFrame, timestamp_col: str, **conditions: Column
) -> DataFrame:
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.groupBy(F.to_date(timestamp_col).alias("flow_date")).agg(*counts)
