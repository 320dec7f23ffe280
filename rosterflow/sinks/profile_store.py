"""The profile store, which holds the latest flat profile for each email."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import data_subject_key
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.operators.subjects import ERASURE_SCHEMA, is_erased, latest_erasures
from rosterflow.schemas import (
    FLAT_COLUMNS,
    FLAT_PROFILE,
    LONG,
    POSITION_COLUMNS,
    TIMESTAMP,
    VALUE_COLUMNS,
    enforce_schema,
    build_struct,
)
from rosterflow.sinks.tables import BatchTable, Transform

STORED_COLUMNS = (*FLAT_COLUMNS, "written_at")

# Sort key that determines the latest row per email. Rows that did not come from a message have a null
# partition and offset, so a message takes precedence when timestamps tie.
VERSION_COLUMNS = ("written_at", *POSITION_COLUMNS)

_ROW_SCHEMA = build_struct(
    FLAT_PROFILE, written_at=TIMESTAMP, msg_partition=LONG, msg_offset=LONG
)


class ProfileStore:
    """A merge-on-read table keyed by exact email. Upserts and erasures append rows without rewriting the store.

    Versions are ordered by message timestamp, partition and offset rather than arrival order, so late
    messages, duplicates and replayed batches never overwrite a newer row. Rows covered by `erasures` are
    excluded from reads immediately, whether they arrived before or after the request, and are physically
    removed by the next `purge`. If `indexed` is set, files are sorted to speed up `matching` lookups.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, indexed: bool = False
    ) -> None:
        index = data_subject_key("email") if indexed else None
        self.table = BatchTable(
            spark,
            f"{out_dir}/profiles",
            _ROW_SCHEMA,
            _get_latest_per_email,
            keys=["email"],
            index=index,
        )
        self.erasures = BatchTable(
            spark, f"{out_dir}/erasures", ERASURE_SCHEMA, latest_erasures
        )

    def seed(self, seed_df: DataFrame) -> None:
        """Initialize a new store from rows with unique emails and a `written_at`. No-op for an existing store."""
        if self.table.is_new():
            self.table.replace(
                seed_df.withColumns(
                    dict.fromkeys(POSITION_COLUMNS, F.lit(None).cast("long"))
                )
            )

    def read(
        self,
        before: int | None = None,
        only: Transform | None = None,
        values: Collection[str] = VALUE_COLUMNS,
    ) -> DataFrame:
        """Read each profile's email, `written_at`, partition, offset and `values` columns. See `BatchTable.read`."""

        def prune_and_filter(rows: DataFrame) -> DataFrame:
            # The merge selects whole rows, which prevents column pruning, so drop unused columns first.
            rows = rows.drop(*(name for name in VALUE_COLUMNS if name not in values))
            return only(rows) if only else rows

        rows = self.table.read(before, prune_and_filter, is_lookup=only is not None)
        if self.erasures.is_new():
            return rows
        return rows.join(
            self.erasures.read_unmerged(before), is_erased("written_at"), "anti"
        )

    def matching(self, lookup_df: DataFrame, subject_key: Column) -> Transform:
        """Return a `read` filter for each `subject_key` in `lookup_df`. It may allow a few false positives."""
        return self.table.matching(lookup_df, subject_key)

    def current_state(
        self,
        lookup_df: DataFrame,
        subject_key: Column,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per email for each `subject_key` in `lookup_df`, flagging erased rows as `deleted`.

        `pending` is the `get_latest_profiles` output for an upcoming `upsert`. Passing it avoids reading
        those rows back after the write.
        """
        rows = self.table.read(
            only=self.matching(lookup_df, subject_key), pending=pending
        )
        # Combine subjects with their erasures first, so the wide profile rows are joined only once.
        subjects_df = lookup_df.select(
            F.coalesce(subject_key, F.lit("")).alias("subject_email"),
            F.lit(True).alias("is_wanted"),
        )
        cutoffs_df = latest_erasures(
            union_by_name(subjects_df, self.erasures.read_unmerged()),
            F.max("is_wanted").alias("is_wanted"),
        )
        matched_df = rows.join(
            cutoffs_df.filter("is_wanted"), _matches_subject("subject_email")
        )
        return matched_df.select(
            *FLAT_COLUMNS,
            F.coalesce(is_erased("written_at"), F.lit(False)).alias("deleted"),
        )

    def upsert(
        self, profiles: DataFrame, batch_id: int | None = None, is_merged: bool = False
    ) -> None:
        """Upsert flat profiles with their message timestamp, partition and offset. Streaming writes pass a `batch_id`.

        Set `is_merged` only if the input is already deduplicated by email, e.g. by `get_latest_profiles`.
        """
        self.table.append(
            profiles.withColumnRenamed("msg_ts", "written_at"), batch_id, is_merged
        )

    def erased(self, rows: DataFrame) -> DataFrame:
        """Filter the store's `rows`, current or superseded, to those covered by an erasure."""
        return rows.join(self.erasures.read_unmerged(), is_erased("written_at"), "semi")

    def purge(self, before: int | None = None) -> None:
        """Physically remove erased profiles from the store's files. See `BatchTable.purge`."""
        self.table.purge(self.erased, ["email", "written_at"], before)

    def compact(self) -> list[str]:
        """Compact the store into one directory, dropping superseded and erased rows. See `rewrite`."""
        return self.rewrite(self.read())

    def rewrite(self, retained_df: DataFrame) -> list[str]:
        """Overwrite the store with `retained_df` and delete the superseded files written by this run.

        Returns the directories from earlier runs, which are no longer read, for the storage owner to delete.
        """
        self.table.replace(retained_df)
        self.table.discard_replaced()
        return self.table.replaced_folders()


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest flat profile for each email, in the store's row schema."""
    return _get_latest_per_email(
        enforce_schema(profiles.withColumnRenamed("msg_ts", "written_at"), _ROW_SCHEMA)
    )


def _get_latest_per_email(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, ["email"], VERSION_COLUMNS)


def _matches_subject(column: str) -> Column:
    """Build a join condition matching the email's data subject key to `column`.

    A blank email has no subject key but is still a valid store key, so it maps to the empty string.
    """
    return F.coalesce(data_subject_key("email"), F.lit("")) == F.col(column)
