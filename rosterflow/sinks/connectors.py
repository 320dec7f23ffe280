"""Sinks that mirror the stream's output to serving databases, with Parquet-backed alternatives.

Each database requires its Spark connector on the classpath. Endpoints and credentials are passed as
connector options. All sinks are idempotent under micro-batch replay and can be read back.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.aggregates import Aggregates
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.schemas import (
    BOOLEAN,
    FLAT_COLUMNS,
    FLAT_PROFILE,
    LONG,
    VALUE_COLUMNS,
    enforce_schema,
    build_struct,
)
from rosterflow.session import cached
from rosterflow.sinks.collections import (
    DOCUMENT_SCHEMAS,
    CollectionsSink,
    build_batch_documents,
)
from rosterflow.sinks.tables import BatchTable

log = logging.getLogger(__name__)

_CHANGE_SCHEMA = build_struct(FLAT_PROFILE, deleted=BOOLEAN)


class ServingTable(ABC):
    """A table of flat profiles with email as the primary key."""

    def prepare(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""

    def purge(self, spark: SparkSession) -> None:
        """Physically remove deleted rows, for backends that don't do so automatically."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current flat profiles."""

    def apply(self, changes: DataFrame) -> int:
        """Upsert flat profiles (one per email), delete those marked `deleted`, and return the rejected row count.

        Rows with an empty email are rejected because databases don't accept an empty key. All rows in a
        call share one write timestamp, later than any previous one, so each fully replaces its prior version.
        """
        with cached(enforce_schema(changes, _CHANGE_SCHEMA), lazily=True) as df:
            rejected_count = df.filter(F.col("email") == "").count()
            value_exprs = {
                name: F.when(~F.col("deleted"), F.col(name)) for name in VALUE_COLUMNS
            }
            now_micros = F.lit(time.time_ns() // 1000)
            self._write(
                df.filter(F.col("email") != "").withColumns(
                    {**value_exprs, "written_micros": now_micros}
                )
            )
        if rejected_count:
            log.warning("%d profile with an empty email isn't served", rejected_count)
        return rejected_count

    @abstractmethod
    def _write(self, changes: DataFrame) -> None:
        """Write the changes, using `written_micros` as the write timestamp."""


@dataclass(frozen=True)
class CassandraServingTable(ServingTable):
    """A serving table backed by Cassandra.

    `catalog` is the connector's Spark catalog, used to create a missing keyspace and table with
    replication factor `replicas`. If it is not set, the table must already exist.
    """

    keyspace: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    catalog: str | None = None
    replicas: int = 3
    connector: str = "org.apache.spark.sql.cassandra"

    def prepare(self, spark: SparkSession) -> None:
        """Create the keyspace and table if they do not exist."""
        if self.catalog is None:
            return
        keyspace = f"`{self.catalog}`.`{self.keyspace}`"
        replication = (
            f"'class' = 'SimpleStrategy', 'replication_factor' = '{self.replicas:d}'"
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {keyspace} WITH PROPERTIES ({replication})"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {keyspace}.`{self.table}` ({FLAT_PROFILE.toDDL()})"
            f" USING {self.connector} PARTITIONED BY (email)"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current flat profiles."""
        return enforce_schema(
            spark.read.format(self.connector).options(**self._options()).load(),
            FLAT_PROFILE,
        )

    def _write(self, changes: DataFrame) -> None:
        """Write the changes to Cassandra.

        The connector's DataFrame API can't delete, so deleted rows are written as nulls with a one-second TTL.
        """
        for is_deleted, ttl_options in ((False, {}), (True, {"ttl": "1"})):
            writer = (
                changes.filter(F.col("deleted") == is_deleted)
                .drop("deleted")
                .write.format(self.connector)
            )
            writer.options(
                **self._options(), **ttl_options, writetime="written_micros"
            ).mode("append").save()

    def _options(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.table, **self.options}


@dataclass(frozen=True)
class ParquetServingTable(ServingTable):
    """A serving table backed by Parquet files under `path`."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current flat profiles."""
        return self._live_rows(spark).select(*FLAT_COLUMNS)

    def is_new(self, spark: SparkSession) -> bool:
        """Return whether the table has never been written to."""
        return self._table(spark).is_new()

    def purge(self, spark: SparkSession) -> None:
        """Rewrite the table without superseded and deleted rows. See `BatchTable.require_absent`."""
        table = self._table(spark)
        if len(table.folders()) > 1 or not table.read().filter("deleted").isEmpty():
            table.replace(self._live_rows(spark))
        table.require_absent(lambda df: df.join(self.read(spark), "email", "anti"))

    def _write(self, changes: DataFrame) -> None:
        self._table(changes.sparkSession).append(changes, is_merged=True)

    def _live_rows(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read().filter(~F.col("deleted"))

    def _table(self, spark: SparkSession) -> BatchTable:
        deduplicate = partial(
            greatest_per_key, keys=["email"], order=["written_micros"]
        )
        return BatchTable(
            spark,
            self.path,
            build_struct(_CHANGE_SCHEMA, written_micros=LONG),
            deduplicate,
            keys=["email"],
        )


@dataclass(frozen=True)
class MongoCollections:
    """The three aggregate collections, backed by MongoDB."""

    database: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "mongodb"

    def prepare(self, spark: SparkSession) -> None:
        """No-op: MongoDB creates databases and collections on first write."""

    def read(self, spark: SparkSession) -> Aggregates:
        """Read the documents from all batches."""

        def read_collection(name: str) -> DataFrame:
            return (
                spark.read.schema(DOCUMENT_SCHEMAS[name])
                .format(self.connector)
                .options(**self._options(name))
                .load()
            )

        return Aggregates(**{name: read_collection(name) for name in DOCUMENT_SCHEMAS})

    def write(self, profiles: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's documents. Each `_id` combines the batch ID and group label, so replays are idempotent."""
        for name, documents in (
            build_batch_documents(profiles, batch_id)._asdict().items()
        ):
            label_columns = [
                column for column, dtype in documents.dtypes if dtype == "string"
            ]
            writer = documents.withColumn(
                "_id", F.concat_ws(":", "batch_id", *label_columns)
            ).write.format(self.connector)
            writer.options(**{"operationType": "replace", **self._options(name)}).mode(
                "append"
            ).save()

    def _options(self, collection: str) -> dict[str, str]:
        return {"database": self.database, "collection": collection, **self.options}


@dataclass(frozen=True)
class ParquetCollections:
    """The three aggregate collections, backed by Parquet files under `path`."""

    path: str

    def prepare(self, spark: SparkSession) -> None:
        """No-op: the directories are created on first use."""

    def read(self, spark: SparkSession) -> Aggregates:
        """Read the documents from all batches."""
        return CollectionsSink(spark, self.path).read()

    def write(self, profiles: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's documents, replacing any output from a previous attempt."""
        CollectionsSink(profiles.sparkSession, self.path).append(profiles, batch_id)


Mirror = ServingTable | MongoCollections | ParquetCollections
