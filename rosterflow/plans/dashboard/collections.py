"""Jobs that chart, compact, validate and backfill the append-only aggregate collections.

A replayed batch writes duplicate documents with higher ids. Only the latest attempt is used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.aggregates import (
    AGGREGATE_INPUTS,
    Aggregates,
    aggregate_ages,
    aggregate_profiles,
    merge_aggregates,
)
from rosterflow.operators.batches import with_batch
from rosterflow.operators.frames import union_by_name, union_with_source
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.operators.profiles import get_accepted_messages
from rosterflow.session import cached, materialize, resolve_output_dir
from rosterflow.sinks.collections import CollectionsSink, Dashboard
from rosterflow.sinks.tables import publish_all
from rosterflow.sources.tables import read_messages, read_table


class DocumentTable(NamedTuple):
    """A collection's table name, label columns (if any) and count column."""

    name: str
    labels: tuple[str, ...]
    amount: str

    def last_tries(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and deduplicate the documents, keeping the highest id per batch and label."""
        return greatest_per_key(
            read_table(spark, data_dir, self.name),
            ["batch_id", *self.labels],
            ["doc_id"],
        )

    def group_label(self) -> Column:
        """Return the label column, or the literal 'all' for a collection without labels."""
        return (F.col(*self.labels) if self.labels else F.lit("all")).alias(
            "group_label"
        )


DOCUMENT_TABLES = (
    DocumentTable("age_docs", (), "age_count"),
    DocumentTable("nationality_docs", ("nat",), "user_count"),
    DocumentTable("domain_docs", ("email_domain",), "domain_count"),
)


def read_documents(spark: SparkSession, data_dir: str) -> Aggregates:
    """Read the three collections, deduplicating replayed documents."""
    return Aggregates(*(table.last_tries(spark, data_dir) for table in DOCUMENT_TABLES))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the nationality bar chart, average-age caption and domain pie chart from the collections."""
    dashboard = Dashboard(
        spark, resolve_output_dir(spark, out_dir, "dashboard_refresh")
    )
    return dashboard.refresh(read_documents(spark, data_dir))


def collection_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated collections, and report the totals per label before and after compaction."""
    compacted = publish_all(
        {table.name: table.last_tries(spark, data_dir) for table in DOCUMENT_TABLES},
        resolve_output_dir(spark, out_dir, "collection_compaction"),
    )

    def union_raw_and_compacted(table: DocumentTable) -> DataFrame:
        raw = read_table(spark, data_dir, table.name).select(
            table.group_label(), F.col(table.amount).alias("raw")
        )
        return union_by_name(
            raw,
            compacted[table.name].select(
                table.group_label(), F.col(table.amount).alias("kept")
            ),
        )

    counts = union_with_source(
        {table.name: union_raw_and_compacted(table) for table in DOCUMENT_TABLES},
        "table_name",
    )
    return counts.groupBy("table_name", "group_label").agg(
        F.count("raw").alias("documents"),
        (F.count("raw") - F.count("kept")).alias("removed"),
        F.sum("raw").alias("raw_total"),
        F.sum("kept").alias("kept_total"),
    )


def collection_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch was written to all three collections and whether their totals are consistent."""
    documents = union_by_name(*read_documents(spark, data_dir))
    batches = documents.groupBy("batch_id").agg(
        F.sum("age_count").alias("age_count"),
        F.sum("user_count").alias("nationality_total"),
        F.sum("domain_count").alias("domain_total"),
    )
    age_count = F.col("age_count")
    nationality_total = F.col("nationality_total")
    domain_total = F.col("domain_total")
    status = (
        F.when(
            (age_count == 0) & nationality_total.isNull() & domain_total.isNull(),
            "empty",
        )
        .when(
            age_count.isNull() | nationality_total.isNull() | domain_total.isNull(),
            "incomplete",
        )
        .when(
            (nationality_total != domain_total) | (age_count > nationality_total),
            "unequal",
        )
        .otherwise("ok")
    )
    return batches.withColumn("status", status)


def batch_aggregates_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the documents of every recorded batch from the topic, in one job instead of batch by batch."""
    collections = CollectionsSink(
        spark, resolve_output_dir(spark, out_dir, "batch_aggregates_backfill")
    )
    offsets = read_table(spark, data_dir, "batch_offsets")
    batch_ids = offsets.select("batch_id")
    profiles = materialize(
        get_accepted_messages(read_messages(spark, data_dir), *AGGREGATE_INPUTS)
    )
    with cached(
        with_batch(profiles, offsets)
        .dropna(subset="batch_id")
        .select("batch_id", *AGGREGATE_INPUTS)
    ) as batched:
        # Union in the batch ids so that a batch without profiles still gets an age document.
        ages = aggregate_ages(union_by_name(batched, batch_ids), "batch_id")
        collections.backfill(
            aggregate_profiles(batched, "batch_id")._replace(average_age=ages),
            batch_ids,
        )
    return merge_aggregates(collections.read(), "batch_id")
