"""Sinks for the three aggregate collections and the dashboard's chart tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.aggregates import (
    CHART_NAMES,
    Aggregates,
    aggregate_profiles,
    build_chart_tables,
)
from rosterflow.operators.frames import union_by_name
from rosterflow.schemas import DOUBLE, LONG, TEXT, build_struct
from rosterflow.session import run_together
from rosterflow.sinks.tables import BatchTable

DOCUMENT_SCHEMAS = {
    "average_age": build_struct(
        batch_id=LONG, avg_age=DOUBLE, age_count=LONG, age_sum=LONG
    ),
    "user_count_by_nationality": build_struct(batch_id=LONG, nat=TEXT, user_count=LONG),
    "common_email_domains": build_struct(
        batch_id=LONG, email_domain=TEXT, domain_count=LONG
    ),
}
_CHART_SCHEMA = build_struct(
    chart=TEXT, group_label=TEXT, amount=DOUBLE, share=DOUBLE, caption=TEXT
)


def build_batch_documents(profiles: DataFrame, batch_id: int) -> Aggregates:
    """Compute the three aggregates for a micro-batch and tag them with its `batch_id`."""
    return Aggregates(
        *(
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            for df in aggregate_profiles(profiles)
        )
    )


class CollectionsSink:
    """Sink for average age, nationality counts and email domain counts, with one set of documents per batch.

    Writes are not atomic across the three collections. This is safe because a batch is committed
    only after all three succeed, and a replay overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._tables = {
            name: BatchTable(spark, f"{out_dir}/collections/{name}", schema)
            for name, schema in DOCUMENT_SCHEMAS.items()
        }

    def read(self) -> Aggregates:
        """Read the documents from all batches."""
        return Aggregates(
            **{name: table.read() for name, table in self._tables.items()}
        )

    def append(self, profiles: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch of profiles and append the results to the three collections."""
        documents = build_batch_documents(profiles, batch_id)._asdict()
        run_together(
            self._spark,
            *(
                partial(self.append_to, name, df, batch_id)
                for name, df in documents.items()
            ),
        )

    def append_to(self, name: str, documents: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's documents to the named collection."""
        self._tables[name].append(documents, batch_id)

    def backfill(self, documents: Aggregates, batch_ids_df: DataFrame) -> None:
        """Overwrite the batches in `batch_ids_df` with `documents`, leaving other batches unchanged."""

        def backfill_collection(name: str) -> None:
            unchanged_df = (
                self._tables[name].read().join(batch_ids_df, "batch_id", "anti")
            )
            self._tables[name].replace(
                unchanged_df.unionByName(getattr(documents, name))
            )

        run_together(
            self._spark, *(partial(backfill_collection, name) for name in self._tables)
        )


class Dashboard:
    """Sink for the three chart tables that back the dashboard."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._tables = {
            name: BatchTable(spark, f"{out_dir}/charts/{name}", _CHART_SCHEMA)
            for name in CHART_NAMES
        }

    def refresh(self, documents: Aggregates) -> DataFrame:
        """Rebuild the chart tables from all documents and return their rows. The previous version stays readable."""

        def refresh_chart(name: str, df: DataFrame) -> DataFrame:
            self._tables[name].discard_replaced()
            self._tables[name].replace(df)
            return self._tables[name].read()

        chart_dfs = run_together(
            self._spark,
            *(
                partial(refresh_chart, *chart)
                for chart in build_chart_tables(documents).items()
            ),
        )
        return union_by_name(*chart_dfs)
