"""Tests for the CLI, configuration and connectors. Host names and passwords are synthetic test data."""

import json
import logging
from datetime import UTC
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rosterflow import catalog, cli
from rosterflow.config import load_config
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.plans.ingest.producer import encode
from rosterflow.schemas import FLAT_COLUMNS, FLAT_PROFILE
from rosterflow.session import get_shared_dir, get_task_slots
from rosterflow.sinks.connectors import CassandraServingTable, MongoCollections
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sinks.tables import read_published
from rosterflow.sources.topic import (
    FolderTopic,
    KafkaTopic,
    OffsetConflictError,
    from_kafka,
    to_kafka,
)
from tests.builders import (
    add_segment,
    at,
    make_message,
    make_profile,
    make_request,
    make_stored_profile,
    table,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted


@pytest.fixture
def command(spark, monkeypatch, start_new_run):
    """Return a CLI runner that uses the test Spark session and starts a new run for each command."""
    monkeypatch.setattr(cli, "build_session", lambda settings=None: spark)

    def run(*args) -> None:
        start_new_run()
        cli.main([str(arg) for arg in args])

    return run


@pytest.fixture
def config_file(tmp_path, monkeypatch):
    monkeypatch.setenv("PROFILES_HOME", str(tmp_path))
    path = tmp_path / "deployment.toml"
    path.write_text("""
        out_dir = "${PROFILES_HOME}/out"
        progress_dir = "${PROFILES_HOME}/progress"
        topic = { kind = "folder", path = "${PROFILES_HOME}/topic", files_per_batch = 4 }
        """)
    return path


def test_cli_runs_end_to_end_from_fetched_profiles_to_dashboard(
    spark, command, config_file, small_data, tmp_path, capsys
):
    command("produce", "--config", config_file, "--data", small_data)
    command("stream", "--config", config_file)
    command("audit", "--config", config_file)
    command("dashboard", "--config", config_file, "--once")
    charts_df = union_by_name(
        *(
            read_published(spark, str(chart_dir))
            for chart_dir in (tmp_path / "out" / "charts").iterdir()
        )
    )
    assert_matches_sql(charts_df, small_data, "fetch_to_dashboard")
    assert "Average Age: " in capsys.readouterr().out
    assert sorted(folder.name for folder in (tmp_path / "progress").iterdir()) == [
        "audit",
        "main",
    ]

    profiles = collect_sorted(ProfileStore(spark, f"{tmp_path}/out").read())
    batch_dirs = sorted(map(str, (tmp_path / "out" / "profiles").iterdir()))
    command("compact", "--config", config_file)
    assert capsys.readouterr().out.split() == batch_dirs
    assert collect_sorted(read_published(spark, f"{tmp_path}/out/profiles")) == profiles


def test_snapshot_of_healthy_deployment_passes_checks(
    spark, command, config_file, small_data, tmp_path
):
    (tmp_path / "logs" / "store").mkdir(parents=True)
    log_handler = logging.FileHandler(tmp_path / "logs" / "store" / "today.log")
    log_handler.setFormatter(logging.Formatter(cli.LOG_FORMAT))
    command("produce", "--config", config_file, "--data", small_data)
    logging.getLogger("rosterflow").addHandler(log_handler)
    try:
        command("stream", "--config", config_file)
    finally:
        logging.getLogger("rosterflow").removeHandler(log_handler)
        log_handler.close()

    snapshot_dir = str(tmp_path / "snapshot")
    command(
        "snapshot",
        "--config",
        config_file,
        "--data",
        snapshot_dir,
        "--logs",
        tmp_path / "logs",
    )
    assert set(
        collect_sorted(
            catalog.JOBS["store_verification"](spark, snapshot_dir), "status"
        )
    ) == {("equal",)}
    batches = collect_sorted(
        catalog.JOBS["collection_consistency"](spark, snapshot_dir),
        "batch_id",
        "status",
    )
    assert {status for _, status in batches} == {"ok"}
    log_entries = collect_sorted(
        catalog.JOBS["log_parse"](spark, snapshot_dir), "log_level", "message"
    )
    assert log_entries == sorted(
        ("INFO", f"batch {batch_id} written") for batch_id, _ in batches
    )


def test_additional_streams_consume_same_topic_with_separate_checkpoints(
    spark, command, config_file, tmp_path
):
    add_segment(
        tmp_path / "topic",
        [
            make_message(1, make_profile()),
            make_message(2, make_profile(email="ben@example.com")),
        ],
    )
    data_dir = write_tables(
        tmp_path / "data", stored_profiles=[make_stored_profile("ana@example.com")]
    )
    requests = [make_request(1, "erase", "ben@example.com")]
    add_segment(
        tmp_path / "desk" / "subject_requests.parquet", requests, "subject_requests"
    )

    command("stream", "sessions", "--config", config_file)
    command("stream", "new_users", "--config", config_file, "--data", data_dir)
    command("stream", "erasure", "--config", config_file, "--data", tmp_path / "desk")
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/sessions"), "messages"
    ) == [(2,)]
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/new_users"), "email"
    ) == [("ben@example.com",)]
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/out/profiles"), "email"
    ) == [("ana@example.com",)]
    assert sorted(folder.name for folder in (tmp_path / "progress").iterdir()) == [
        "erasure",
        "new_users",
        "sessions",
    ]
    with pytest.raises(SystemExit, match="--data"):
        command("stream", "user_totals", "--config", config_file)


def test_dashboard_refreshes_every_minute_and_retains_two_versions(
    command, config_file, small_data, tmp_path, monkeypatch
):
    sleep_calls = []

    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 3:
            raise KeyboardInterrupt

    monkeypatch.setattr(
        cli, "time", SimpleNamespace(monotonic=lambda: 0, sleep=fake_sleep)
    )
    with pytest.raises(KeyboardInterrupt):
        command("dashboard", "--config", config_file, "--data", small_data)
    assert (
        sleep_calls == [60] * 3
        and len(list((tmp_path / "out" / "charts" / "domain_pie").iterdir())) == 2
    )


def test_runs_job_by_name_with_parameters(spark, command, small_data, tmp_path):
    command(
        "run",
        "top_email_domains",
        "--data",
        small_data,
        "--out",
        tmp_path,
        "--set",
        "top=2",
    )
    assert read_published(spark, f"{tmp_path}/results/top_email_domains").count() == 2
    for setting in ("top=many", "bottom=2"):
        with pytest.raises(SystemExit):
            command("run", "top_email_domains", "--data", small_data, "--set", setting)


def test_readme_documents_every_job_and_stream(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert not [
        name
        for name, job in catalog.JOBS.items()
        if f"| `{name}` | {catalog.get_job_description(job)} |" not in readme
    ]
    assert not [name for name in cli.STREAMS if f"\n| `{name}` " not in readme]


def test_lists_every_job_with_description(command, capsys):
    command("list")
    listing = capsys.readouterr().out
    assert all(
        name in listing and catalog.get_job_description(job).endswith(".")
        for name, job in catalog.JOBS.items()
    )


def test_example_config_reads_secrets_from_environment(pytestconfig, monkeypatch):
    path = str(pytestconfig.rootpath / "examples" / "cluster.toml")
    for name in (
        "KAFKA_JAAS_CONFIG",
        "CASSANDRA_USER",
        "CASSANDRA_PASSWORD",
        "MONGODB_URI",
    ):
        monkeypatch.setenv(name, "made-up-secret")
    config = load_config(path)
    assert (
        isinstance(config.topic, KafkaTopic)
        and config.requests.table == "subject_requests"
    )
    assert [
        package.count(":") for package in config.spark["spark.jars.packages"].split(",")
    ] == [2, 2, 2]
    assert [type(mirror) for mirror in config.mirrors] == [
        CassandraServingTable,
        MongoCollections,
    ]
    assert "made-up-secret" in config.mirrors[
        1
    ].options.values() and "made-up-secret" not in repr(config)

    monkeypatch.delenv("MONGODB_URI")
    with pytest.raises(ValueError, match="MONGODB_URI"):
        load_config(path)


def test_rejects_unknown_config_key(config_file):
    config_file.write_text(
        config_file.read_text().replace("files_per_batch", "file_per_batch")
    )
    with pytest.raises(ValueError, match="file_per_batch"):
        load_config(str(config_file))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_task_slots_use_shuffle_partitions_during_cluster_startup():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        get_task_slots(
            SimpleNamespace(
                conf={"spark.sql.shuffle.partitions": "4000"}, sparkContext=context
            )
        )
        == 4000
    )


def test_envelopes_round_trip_through_kafka_schema(spark):
    messages_df = table(
        spark, "profile_messages", [make_message(5, make_profile(), 0.25, partition=3)]
    )
    broker_metadata = {
        "topic": "user_profiles",
        "partition": 3,
        "offset": 5,
        "timestampType": 0,
    }
    kafka_df = to_kafka(messages_df).withColumns(
        {name: F.lit(value) for name, value in broker_metadata.items()}
    )
    assert (
        kafka_df.select(F.unix_millis("timestamp")).first()[0]
        == at(0.25).replace(tzinfo=UTC).timestamp() * 1000
    )
    assert collect_sorted(from_kafka(kafka_df)) == collect_sorted(messages_df)


def test_messages_with_same_key_are_distributed_across_partitions(spark):
    messages_df = table(
        spark, "profile_messages", [make_message(offset, None) for offset in range(400)]
    )
    assert collect_sorted(to_kafka(messages_df).select("partition").distinct()) == [
        (None,)
    ]
    partition_sizes = dict(
        to_kafka(messages_df, partitions=4).groupBy("partition").count().collect()
    )
    assert (
        sorted(partition_sizes) == [0, 1, 2, 3] and max(partition_sizes.values()) < 150
    )


def test_kafka_backlog_sums_lag_across_partitions(spark):
    progress = SimpleNamespace(
        latestOffset='{"user_profiles":{"0":9,"1":4}}',
        endOffset='{"user_profiles":{"0":7}}',
    )
    assert KafkaTopic("broker.example:9092").backlog(spark)(progress, 0) == 6


def test_kafka_reader_starts_at_earliest_or_given_offsets():
    topic = KafkaTopic(
        "broker.example:9092",
        partitions=3,
        messages_per_batch=500,
        options={"minPartitions": "40"},
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "user_profiles",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "40",
    }
    starting_offsets = json.loads(
        topic.reader_options({0: 7, 2: 2**40})["startingOffsets"]
    )
    assert starting_offsets == {"user_profiles": {"0": 7, "1": -2, "2": 2**40}}


def test_publish_is_idempotent_and_rejects_conflicting_fetch_ids(spark, tmp_path):
    def encode_fetches(*emails: str):
        rows = [
            {"fetch_id": n, "fetched_at": at(n), "profile": make_profile(email=email)}
            for n, email in enumerate(emails)
        ]
        return encode(table(spark, "fetched_users", rows))

    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(encode_fetches("ana"))
    topic.publish(encode_fetches("ana", "ben"))
    with pytest.raises(OffsetConflictError, match="at 1 of"):
        topic.publish(encode_fetches("ana", "cleo", "dan"))
    assert collect_sorted(
        get_accepted_deliveries(topic.read(spark), "email"), "email"
    ) == [("ana",), ("ben",)]
    assert (
        encode_fetches(*["ana"] * 1000).select("msg_partition").distinct().count() > 10
    )
    with pytest.raises(ValueError, match="partitions"):
        KafkaTopic("broker.example:9092").publish(encode_fetches("ana"))


@pytest.fixture
def batch(spark):
    rows = [
        make_message(1, make_profile(nat="XB"), 9),
        make_message(2, make_profile(), 3),
        make_message(3, make_profile(email="")),
    ]
    return get_accepted_deliveries(
        table(spark, "profile_messages", rows), *FLAT_COLUMNS
    )


def test_cassandra_writes_full_rows_and_deletes_with_increasing_timestamps(
    spark, batch, tmp_path
):
    mirror = CassandraServingTable(
        "people", "profiles", {"path": str(tmp_path)}, connector="parquet"
    )
    assert (
        mirror.apply(
            batch.filter("msg_offset != 2").withColumn("deleted", F.lit(False))
        )
        == 1
    )
    assert collect_sorted(mirror.read(spark), "email", "nat") == [
        ("ana@example.com", "XB")
    ]
    assert (
        mirror.apply(batch.filter("msg_offset = 2").withColumn("deleted", F.lit(True)))
        == 0
    )
    written_df = (
        spark.read.parquet(str(tmp_path))
        .orderBy("written_micros")
        .select("email", "nat")
    )
    assert written_df.collect() == [
        ("ana@example.com", "XB"),
        ("ana@example.com", None),
    ]


def test_mirrors_match_store_tie_breaking_and_pass_checks(
    spark, command, config_file, tmp_path
):
    mirrors = [
        f'{{ kind = "{kind}_folder", path = "{tmp_path}/{kind}" }}'
        for kind in ("profile", "collection")
    ]
    config_file.write_text(f"{config_file.read_text()}mirrors = [{', '.join(mirrors)}]")
    for offset, city in ((2, None), (1, "Zeta")):
        add_segment(
            tmp_path / "topic",
            [make_message(offset, make_profile(location__city=city), seconds=5)],
        )
        command("stream", "--config", config_file)

    snapshot_dir = str(tmp_path / "snapshot")
    command("snapshot", "--config", config_file, "--data", snapshot_dir, "--serving")
    assert collect_sorted(
        load_config(str(config_file)).mirrors[0].read(spark), "email", "city"
    ) == [("ana@example.com", None)]
    assert collect_sorted(
        catalog.JOBS["store_verification"](spark, snapshot_dir), "status"
    ) == [("equal",)]
    assert (
        collect_sorted(
            catalog.JOBS["collection_consistency"](spark, snapshot_dir), "status"
        )
        == [("ok",)] * 2
    )


def test_creates_missing_profile_table_with_email_partition_key(spark):
    mirror = CassandraServingTable(
        "people", "profiles", catalog="spark_catalog", connector="parquet"
    )
    mirror.prepare(spark)
    mirror.prepare(spark)
    columns = spark.catalog.listColumns("people.profiles")
    assert {column.name: column.dataType for column in columns} == {
        field.name: field.dataType.simpleString() for field in FLAT_PROFILE
    }
    assert [column.name for column in columns if column.isPartition] == ["email"]


def test_mongodb_document_ids_are_stable_on_replay(spark, batch, tmp_path):
    mirror = MongoCollections("dashboard", {"path": str(tmp_path)}, connector="json")
    mirror.write(batch, 4)
    mirror.write(batch, 4)
    id_counts_df = spark.read.json(str(tmp_path)).groupBy("_id").count()
    assert collect_sorted(id_counts_df) == [
        ("4", 2),
        ("4:", 2),
        ("4:XA", 2),
        ("4:XB", 2),
        ("4:example.com", 2),
    ]
    assert set(
        collect_sorted(mirror.read(spark).user_count_by_nationality.dropna())
    ) == {(4, "XA", 2), (4, "XB", 1)}
