"""Erasure of residual personal data in records with no subject key: logs and messages without a parsed email."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_text import decode_utf8_lossy
from rosterflow.functions.personal_data import extract_pii_matches
from rosterflow.functions.text import ascii_lower
from rosterflow.operators.frames import union_with_source
from rosterflow.operators.joins import Lookup, lookup_join, anti_join
from rosterflow.operators.logs import split_log_prefix, with_entry_start
from rosterflow.operators.profiles import field, parse
from rosterflow.operators.subjects import erasures
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.session import materialize, resolve_output_dir
from rosterflow.sinks.tables import (
    IncompleteErasureError,
    Transform,
    run_deletions_concurrently,
    publish,
    publish_without,
)
from rosterflow.sources.tables import read_messages, read_table

_LINE_KEY = ("log_file", "line_no")


def leftover_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logs and topic archive, dropping entries and unparsed messages that mention an erased subject.

    Log entries are deleted in full, since their other lines may contain the rest of the profile. The output is
    rescanned to verify the erasure. The report has one row per deleted record, with a subject count but no identities.
    """
    out_dir = resolve_output_dir(spark, out_dir, "leftover_erasure")
    erased_subjects = Lookup.of(
        erasures(read_table(spark, data_dir, "subject_requests")).select(
            "subject_email"
        )
    )

    def find_subject_mentions(
        df: DataFrame, keys: tuple[str, ...], text: Column
    ) -> DataFrame:
        emails = df.select(
            *keys, F.explode(extract_pii_matches(text, "email")).alias("email")
        )
        normalized_emails = emails.select(
            *keys, ascii_lower("email").alias("subject_email")
        )
        return lookup_join(
            normalized_emails,
            erased_subjects,
            ["subject_email"],
            keys,
            "semi",
            costly=True,
        )

    def find_log_mentions(lines: DataFrame) -> DataFrame:
        return find_subject_mentions(lines, _LINE_KEY, F.col("line_text"))

    def find_message_mentions(messages: DataFrame) -> DataFrame:
        without_email = parse(messages, ["email"]).filter(field("email").isNull())
        return find_subject_mentions(
            without_email, POSITION_COLUMNS, decode_utf8_lossy(F.col("msg_value"))
        )

    def erase_and_verify(
        table_name: str,
        to_delete: Lookup,
        keys: tuple[str, ...],
        find_mentions: Transform,
    ) -> None:
        retained = anti_join(read_table(spark, data_dir, table_name), to_delete, keys)
        if not find_mentions(
            publish_without(retained, f"{out_dir}/{table_name}", find_mentions)
        ).isEmpty():
            raise IncompleteErasureError(
                f"erased people are still named in {out_dir}/{table_name}"
            )

    def purge_logs() -> DataFrame:
        lines = read_table(spark, data_dir, "log_lines")
        mentions = Lookup.of(find_log_mentions(lines).distinct())
        to_delete = _expand_to_full_entries(lines, mentions)
        erase_and_verify("log_lines", to_delete, _LINE_KEY, find_log_mentions)
        entries = to_delete.rows.join(
            mentions.hinted(), list(_LINE_KEY), "left"
        ).groupBy("log_file", "entry")
        report = entries.agg(
            F.concat_ws(":", "log_file", F.min("line_no")).alias("record_ref"),
            F.count_distinct("line_no").alias("line_count"),
            F.count_distinct("subject_email").alias("subjects"),
        )
        return report.drop("log_file", "entry")

    def purge_messages() -> DataFrame:
        mentions = find_message_mentions(read_messages(spark, data_dir))
        to_delete = Lookup.of(
            mentions.groupBy(*POSITION_COLUMNS).agg(
                F.count_distinct("subject_email").alias("subjects")
            )
        )
        erase_and_verify(
            "profile_messages", to_delete, POSITION_COLUMNS, find_message_mentions
        )
        return to_delete.rows.select(
            F.concat_ws(":", *POSITION_COLUMNS).alias("record_ref"), "subjects"
        )

    reports = dict(
        zip(
            ("log_lines", "profile_messages"),
            run_deletions_concurrently(spark, purge_logs, purge_messages),
        )
    )
    return publish(union_with_source(reports, "dataset"), f"{out_dir}/leftover_report")


def _expand_to_full_entries(lines: DataFrame, matched_lines: Lookup) -> DataFrame:
    """Return `log_file`, `line_no` and `entry` for all lines of the log entries that contain any of `matched_lines`."""
    lines_with_start = with_entry_start(
        split_log_prefix(lines).select(*_LINE_KEY, "prefix").distinct()
    )
    lines_with_entry = materialize(
        lines_with_start.select(
            *_LINE_KEY, F.struct("log_file", "opener_no").alias("entry")
        )
    )
    matched_entries = Lookup.of(
        lines_with_entry.join(matched_lines.hinted(), list(_LINE_KEY), "semi")
        .select("entry")
        .distinct()
    )
    return Lookup.of(
        lookup_join(lines_with_entry, matched_entries, ["entry"], ["line_no"], "semi")
    )
