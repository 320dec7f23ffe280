"""Data subject access and erasure requests."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.json_text import decode_utf8_lossy
from rosterflow.functions.personal_data import extract_pii_matches
from rosterflow.functions.text import ascii_lower, data_subject_key
from rosterflow.functions.times import DEFAULT_AS_OF
from rosterflow.operators.frames import union_by_name, union_with_source
from rosterflow.operators.joins import Lookup, lookup_join, anti_join
from rosterflow.operators.profiles import field, parse
from rosterflow.operators.subjects import erasures, filter_requests_by_kind
from rosterflow.schemas import DISCLOSABLE_LEAF_PATHS, FLAT_COLUMNS, POSITION_COLUMNS
from rosterflow.session import cached, materialize_with_metrics, resolve_output_dir
from rosterflow.sinks.tables import (
    IncompleteErasureError,
    run_deletions_concurrently,
    publish,
    publish_without,
)
from rosterflow.sources.tables import read_fetched, read_messages, read_table

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class PersonalDataTable(NamedTuple):
    """A table containing personal data: its key columns, timestamp column, and a function that derives `email`."""

    table: str
    keys: tuple[str, ...]
    time: str
    with_email: Callable[[DataFrame], DataFrame]
    report_column: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return (
            read_messages(spark, data_dir)
            if self is TOPIC
            else read_table(spark, data_dir, self.table)
        )

    def records_of(self, rows: DataFrame, subjects: Lookup) -> DataFrame:
        """Return the keys, `subject_email`, `recorded_at` and `is_due` erasure flag of the given subjects' records."""
        records = self.with_email(rows).select(
            *self.keys,
            data_subject_key("email").alias("subject_email"),
            F.col(self.time).alias("recorded_at"),
        )
        subject_records = lookup_join(
            records, subjects, ["subject_email"], self.keys, costly=True
        )
        return subject_records.selectExpr(
            *records.columns, "recorded_at <= erase_until as is_due"
        ).distinct()


def _with_profile_email(rows: DataFrame) -> DataFrame:
    return rows.withColumn("email", field("email"))


def _with_body_email(messages: DataFrame) -> DataFrame:
    return _with_profile_email(parse(messages, ["email"]))


STORE = PersonalDataTable(
    "stored_profiles", ("email",), "written_at", lambda rows: rows, "stored_deleted"
)
FETCHES = PersonalDataTable(
    "fetched_users", ("fetch_id",), "fetched_at", _with_profile_email, "fetches_deleted"
)
TOPIC = PersonalDataTable(
    "profile_messages", POSITION_COLUMNS, "msg_ts", _with_body_email, "messages_deleted"
)
PERSONAL_DATA_TABLES = (STORE, FETCHES, TOPIC)


def subject_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the store and both archives without the records covered by erasure requests, and report per subject.

    Records dated after a subject's latest request are retained. The output tables are verified before
    the report is written. Raises if they, or directories from an earlier run, still contain an erased record.
    """
    out_dir = resolve_output_dir(spark, out_dir, "subject_erasure")
    subjects = Lookup.of(erasures(read_table(spark, data_dir, "subject_requests")))

    def erase_records(dataset: PersonalDataTable) -> DataFrame:
        def find_due_records(rows: DataFrame) -> DataFrame:
            return dataset.records_of(rows, subjects).filter("is_due")

        due_records = Lookup.of(find_due_records(dataset.read(spark, data_dir)))
        retained = anti_join(
            read_table(spark, data_dir, dataset.table), due_records, dataset.keys
        )
        written = publish_without(
            retained, f"{out_dir}/{dataset.table}", find_due_records
        )
        deleted = due_records.rows.select(
            "subject_email", F.lit(dataset.table).alias("deleted_from")
        )
        return union_by_name(
            deleted,
            dataset.records_of(written, subjects).select("subject_email", "is_due"),
        )

    results = union_by_name(
        subjects.rows,
        *run_deletions_concurrently(
            spark,
            *(partial(erase_records, dataset) for dataset in PERSONAL_DATA_TABLES),
        ),
    )
    report = results.groupBy("subject_email").agg(
        F.max("requests").alias("requests"),
        F.max("erase_until").alias("erase_until"),
        *(
            F.count_if(F.col("deleted_from") == dataset.table).alias(
                dataset.report_column
            )
            for dataset in PERSONAL_DATA_TABLES
        ),
        F.count("is_due").alias("records_left"),
        F.count_if("is_due").alias("overdue"),
    )
    report, metrics = materialize_with_metrics(report, overdue=F.sum("overdue"))
    if metrics["overdue"]:
        raise IncompleteErasureError(
            f"{metrics['overdue']} erased records remain in {out_dir}"
        )
    return publish(report.drop("overdue"), f"{out_dir}/erasure_report")


def erasure_deadlines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return subjects with a pending erasure and the days left until their deadline (negative if overdue).

    The deadline is one month after the earliest request that covers a record not yet erased.
    """
    requests = read_table(spark, data_dir, "subject_requests")
    subjects = Lookup.of(erasures(requests))
    records = union_by_name(
        *(
            dataset.records_of(dataset.read(spark, data_dir), subjects)
            for dataset in PERSONAL_DATA_TABLES
        )
    )
    pending_subjects = Lookup.of(
        records.filter("is_due")
        .groupBy("subject_email")
        .agg(
            F.count("*").alias("records_held"),
            F.min("recorded_at").alias("oldest_record_at"),
        )
    )
    pending_requests = (
        lookup_join(
            filter_requests_by_kind(requests, "erase"),
            pending_subjects,
            ["subject_email"],
            ["requested_at"],
        )
        .filter("requested_at >= oldest_record_at")
        .groupBy("subject_email", "records_held")
        .agg(F.min("requested_at").alias("requested_at"))
    )
    due_on = F.add_months(F.to_date("requested_at"), 1)
    return pending_requests.withColumns(
        {"due_on": due_on, "days_left": F.datediff(due_on, F.lit(as_of))}
    )


def subject_access_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all records of each subject who requested access as JSON Lines, excluding credentials.

    A subject with no records gets one placeholder row with `dataset` set to "none".
    """
    requests = filter_requests_by_kind(
        read_table(spark, data_dir, "subject_requests"), "access"
    )
    subjects = Lookup.of(requests.select("subject_email").distinct())

    def build_export(
        profiles: DataFrame, dataset: PersonalDataTable, city_path: str
    ) -> DataFrame:
        records = profiles.select(
            data_subject_key(field("email")).alias("subject_email"),
            F.concat_ws(":", *dataset.keys).alias("record_ref"),
            F.col(dataset.time).alias("recorded_at"),
            "profile",
        )
        subject_records = lookup_join(
            records, subjects, ["subject_email"], ["record_ref"], "semi", costly=True
        )
        content = F.to_json("profile", {"ignoreNullFields": "false"})
        return subject_records.withColumns(
            {"nat": field("nat"), "city": field(city_path), "content": content}
        ).drop("profile")

    stored = STORE.read(spark, data_dir).withColumn("profile", F.struct(*FLAT_COLUMNS))
    # For most message bodies, only the email is parsed. Credentials are neither parsed nor read from the fetches.
    keyed_messages = _with_body_email(TOPIC.read(spark, data_dir)).withColumn(
        "subject_email", data_subject_key("email")
    )
    messages = parse(
        subjects.sift(keyed_messages, ["subject_email"]), DISCLOSABLE_LEAF_PATHS
    )
    exports_by_table = {
        STORE.table: build_export(stored, STORE, "city"),
        FETCHES.table: build_export(
            read_fetched(spark, data_dir, DISCLOSABLE_LEAF_PATHS),
            FETCHES,
            "location.city",
        ),
        TOPIC.table: build_export(messages, TOPIC, "location.city").distinct(),
    }
    with cached(union_with_source(exports_by_table, "dataset")) as records:
        unmatched_subjects = subjects.rows.join(
            records.select("subject_email").distinct(), "subject_email", "anti"
        )
        export = union_by_name(
            unmatched_subjects.withColumns(
                {"dataset": F.lit("none"), "record_ref": F.lit("")}
            ),
            records,
        )
        path = f"{resolve_output_dir(spark, out_dir, 'subject_access_export')}/access_export"
        return publish(export, path, "json", timestampNTZFormat=_MICROSECOND_FORMAT)


def erasure_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residual occurrences of erased subjects' emails in log lines and in message bodies with no parsed email."""

    def count_email_mentions(
        rows: DataFrame, keys: tuple[str, ...], text: Column
    ) -> DataFrame:
        matches = rows.select(
            *keys,
            F.posexplode(extract_pii_matches(text, "email")).alias("match_no", "email"),
        ).distinct()
        return matches.groupBy(ascii_lower("email").alias("subject_email")).agg(
            F.count_distinct(*keys).alias("records"), F.count("*").alias("mentions")
        )

    messages_without_email = _with_body_email(read_messages(spark, data_dir)).filter(
        F.col("email").isNull()
    )
    mentions_by_table = {
        "log_lines": count_email_mentions(
            read_table(spark, data_dir, "log_lines"),
            ("log_file", "line_no"),
            F.col("line_text"),
        ),
        "profile_messages": count_email_mentions(
            messages_without_email,
            POSITION_COLUMNS,
            decode_utf8_lossy(F.col("msg_value")),
        ),
    }
    erased_subjects = erasures(read_table(spark, data_dir, "subject_requests"))
    return union_with_source(mentions_by_table, "dataset").join(
        erased_subjects, "subject_email", "semi"
    )
