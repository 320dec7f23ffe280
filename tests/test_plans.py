"""Physical plan tests for what jobs read, parse and shuffle when the topic is a multi-file archive."""

import re
from pathlib import Path

import pytest

from rosterflow.catalog import JOBS
from rosterflow.session import session_settings
from rosterflow.sources.tables import (
    TABLE_SCHEMAS,
    read_messages,
    read_table,
    table_path,
)
from tests.plans import physical_plan, record_plans


@pytest.fixture(scope="module")
def archive(spark, small_data, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    for table_name in TABLE_SCHEMAS.keys() - {"profile_messages"}:
        Path(table_path(archive_dir, table_name)).symlink_to(
            table_path(small_data, table_name)
        )
    messages_df = read_table(spark, small_data, "profile_messages").repartition(
        spark.sparkContext.defaultParallelism
    )
    messages_df.write.parquet(table_path(archive_dir, "profile_messages"))
    return archive_dir


@pytest.fixture
def plans_of(spark, archive, monkeypatch):
    """Provide a function that runs a job on the archive and returns all of its plans as one string."""

    def collect_plans(job_name: str) -> str:
        plans = record_plans(spark, monkeypatch)
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            result_plan = physical_plan(JOBS[job_name](spark, archive))
        return "\n".join([*plans, result_plan])

    return collect_plans


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("average_age", 2),
        ("user_count_by_nationality", 2),
        ("common_email_domains", 2),
        ("latest_profiles", 1),
        ("age_validation", 1),
        ("profile_quarantine", 1),
        ("pseudonymize_profiles", 1),
    ],
)
def test_bodies_are_parsed_once_and_before_any_shuffle(plans_of, name, shuffles):
    plan = plans_of(name)
    fallback_parse_count = plan.count(".fault) OR isnull(from_json(")
    assert (
        plan.count("from_json(") == 2
        and fallback_parse_count == 1
        and plan.count("Exchange ") == shuffles
    )
    assert plan.rindex("Exchange ") < plan.index("from_json(")


def test_parse_schema_is_pruned_to_needed_leaf_fields(plans_of):
    plan = plans_of("average_age")
    assert "StructField(age," in plan and not re.search(
        r"StructField\((city|password|date),", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "offset_gaps",
        "late_messages",
        "approx_commit_delay",
        "partition_balance",
        "message_volume_forecast",
    ],
)
def test_offset_and_timestamp_jobs_do_not_read_message_bodies(plans_of, name):
    assert "msg_value" not in plans_of(name)


def test_access_export_never_reads_or_parses_credentials(plans_of):
    plan = plans_of("subject_access_export")
    assert "username" in plan and "password" not in plan


def test_read_messages_repartitions_only_when_cores_would_be_idle(
    spark, archive, sample_data
):
    assert "Exchange" not in physical_plan(read_messages(spark, archive))
    # This setting creates many input splits, but only one of them reads the file's single row group.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        is_repartitioned = "Exchange" in physical_plan(
            read_messages(spark, sample_data)
        )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 1)
