"""Change data capture (CDC) for profiles, with the old and new value of each changed column."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rosterflow.config import Config, build_replay_config
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.operators.sequences import (
    BlockedOrdering,
    order_by_send_time,
    drop_blocks_unless_skewed,
    with_previous,
)
from rosterflow.schemas import (
    FLAT_COLUMNS,
    FLAT_PROFILE,
    LONG,
    POSITION_COLUMNS,
    SEND_ORDER,
    MESSAGE_METADATA,
    TEXT,
    TIMESTAMP,
    VALUE_COLUMNS,
    build_struct,
)
from rosterflow.session import cached, run_together
from rosterflow.sinks.tables import BatchTable
from rosterflow.streaming.repeats import run_deduplicated_stream

_MESSAGE_SCHEMA = build_struct(MESSAGE_METADATA, FLAT_PROFILE)
_CHANGE_SCHEMA = build_struct(column_name=TEXT, old_value=TEXT, new_value=TEXT)
_FEED_SCHEMA = build_struct(
    MESSAGE_METADATA,
    email=TEXT,
    previous_ts=TIMESTAMP,
    changes=ArrayType(_CHANGE_SCHEMA),
    batch_id=LONG,
)


class ChangeFeed:
    """Maintains the `feed` table, with one row per message that has changes, and its two state tables.

    An in-order message is compared with its email's row in `last_sent`. Messages can arrive arbitrarily
    late, so `history` retains all of them, but is read only for emails with a late message. The feed row
    of the message that follows a late one in send order is then rewritten.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        email = F.col("email")
        get_latest_per_email = partial(
            greatest_per_key, keys=["email"], order=SEND_ORDER
        )
        get_latest_revisions = partial(
            greatest_per_key, keys=POSITION_COLUMNS, order=["batch_id"]
        )
        self.history = BatchTable(
            spark, f"{out_dir}/sent_profiles", _MESSAGE_SCHEMA, index=email
        )
        self.last_sent = BatchTable(
            spark,
            f"{out_dir}/last_sent_profiles",
            _MESSAGE_SCHEMA,
            get_latest_per_email,
            index=email,
        )
        self.feed = BatchTable(
            spark,
            f"{out_dir}/changes",
            _FEED_SCHEMA,
            get_latest_revisions,
            keys=POSITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Return one row per message and changed column."""
        changes = (
            self.feed.read()
            .select("*", F.inline("changes"))
            .withColumnRenamed("msg_ts", "changed_at")
        )
        return changes.select(
            *POSITION_COLUMNS,
            "column_name",
            "email",
            "changed_at",
            "old_value",
            "new_value",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Append a cached micro-batch that is already deduplicated against earlier batches."""
        writers = (self._write_changes, self.history.append, self.last_sent.append)
        run_together(
            batch.sparkSession,
            *(partial(writer, batch, batch_id) for writer in writers),
        )

    def _write_changes(self, batch: DataFrame, batch_id: int) -> None:
        email = F.col("email")
        is_after_earliest = F.struct(*SEND_ORDER) > F.col("earliest")
        earliest_per_email = batch.groupBy(email).agg(
            F.min(F.struct(*SEND_ORDER)).alias("earliest")
        )
        email_filter = (
            self.last_sent.matching(batch, email)
            if self.last_sent.folders(batch_id)
            else None
        )
        with cached(
            self.last_sent.read(batch_id, email_filter).join(
                earliest_per_email, "email"
            ),
            lazily=True,
        ) as latest_stored:
            late_emails = latest_stored.filter(is_after_earliest).select(
                "email", "earliest"
            )
            history = self.history.read(
                batch_id, self.history.matching(late_emails, email)
            ).join(late_emails, "email")
            # Of the messages sent before an email's earliest new message, only the latest is needed for comparison.
            keyed_history = history.withColumn(
                "own", F.when(is_after_earliest, F.struct(*POSITION_COLUMNS))
            )
            late_context = greatest_per_key(
                keyed_history, ["email", "own"], SEND_ORDER
            ).select(*_MESSAGE_SCHEMA.names)
            with cached(late_context, lazily=True):
                context_rows = union_by_name(
                    latest_stored.filter(~is_after_earliest).select(
                        *_MESSAGE_SCHEMA.names
                    ),
                    late_context,
                )
                ordering = drop_blocks_unless_skewed(
                    union_by_name(batch, context_rows), order_by_send_time("email")
                )
                self.feed.append(
                    compute_changes(batch, batch_id, context_rows, ordering=ordering),
                    batch_id,
                    is_merged=True,
                )


def stream_profile_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the topic and return one row per message and column that differs from the email's previous message."""
    return keep_changes(
        spark, build_replay_config(spark, data_dir, out_dir, "stream_profile_changes")
    )


def keep_changes(spark: SparkSession, config: Config) -> DataFrame:
    """Update the `ChangeFeed` from the stream and return its changes."""
    feed = ChangeFeed(spark, config.out_dir)
    run_deduplicated_stream(
        get_accepted_deliveries(config.topic.stream(spark), *FLAT_COLUMNS),
        feed.write,
        config,
        "changes",
    )
    return feed.read()


def compute_changes(
    batch: DataFrame,
    batch_id: int,
    *context_dfs: DataFrame,
    ordering: BlockedOrdering | None = None,
) -> DataFrame:
    """Return feed rows for the batch's messages, plus corrections for stored messages that now follow one of them."""
    stored_dfs = (df.withColumn("is_new", F.lit(False)) for df in context_dfs)
    messages = union_by_name(batch.withColumn("is_new", F.lit(True)), *stored_dfs)
    lagged = with_previous(
        messages,
        ordering or order_by_send_time("email"),
        [*VALUE_COLUMNS, "msg_ts", "is_new"],
    )
    changes_sql = ", ".join(
        f"if({name} <=> previous.{name}, null,"
        f" ('{name}' as column_name, string(previous.{name}) as old_value, string({name}) as new_value))"
        for name in VALUE_COLUMNS
    )
    is_unchanged = " and ".join(f"{name} <=> previous.{name}" for name in VALUE_COLUMNS)
    # Write a correction even if it has no changes, to retract the changes previously emitted for that message.
    affected = lagged.filter(
        f"if(is_new, previous is not null and not ({is_unchanged}), previous.is_new)"
    )
    return affected.selectExpr(
        *SEND_ORDER,
        "email",
        "previous.msg_ts as previous_ts",
        f"array_compact(array({changes_sql})) as changes",
        f"bigint({batch_id:d}) as batch_id",
    )
