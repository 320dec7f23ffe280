"""Command-line interface: `python -m rosterflow COMMAND`. Exits with a non-zero status on any failure."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from rosterflow import catalog
from rosterflow.config import Schedule, load_config
from rosterflow.plans.dashboard.collections import read_documents
from rosterflow.plans.ingest.producer import publish_fetched
from rosterflow.session import build_session
from rosterflow.sinks.collections import CollectionsSink, Dashboard
from rosterflow.sinks.profile_store import ProfileStore
from rosterflow.sinks.tables import publish, find_stale_folders
from rosterflow.snapshot import write_snapshot
from rosterflow.sources.tables import read_validated_table, table_path
from rosterflow.sources.topic import FolderTopic
from rosterflow.streaming.aggregates import keep_collections
from rosterflow.streaming.audit import run_audit_stream
from rosterflow.streaming.changes import keep_changes
from rosterflow.streaming.erasure import keep_erased_out
from rosterflow.streaming.health import keep_health
from rosterflow.streaming.resume import resume
from rosterflow.streaming.sessions import keep_sessions
from rosterflow.streaming.store import keep_new_users, keep_store, keep_user_totals
from rosterflow.streaming.windows import keep_hourly_nationalities, keep_reject_alerts

REFRESH_SECONDS = 60

# One of the two formats that the log jobs can parse.
LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"

# Maps each stream name to its entry point and the additional input table it requires, if any.
STREAMS = {
    "main": (keep_health, None),
    "profiles": (keep_store, None),
    "collections": (keep_collections, None),
    "changes": (keep_changes, None),
    "sessions": (keep_sessions, None),
    "hourly_nationalities": (keep_hourly_nationalities, None),
    "reject_alerts": (keep_reject_alerts, None),
    "new_users": (keep_new_users, "stored_profiles"),
    "user_totals": (keep_user_totals, "stored_profiles"),
    "resume": (resume, "batch_offsets"),
    "erasure": (keep_erased_out, "subject_requests"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format=LOG_FORMAT)
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterflow", description="Streaming and batch jobs over user profiles."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_command_with_config(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--config", required=True, help="the deployment's TOML file"
        )
        return subparser

    add_command_with_config("produce", _produce).add_argument(
        "--data", required=True, help="folder with fetched_users.parquet"
    )
    add_command_with_config("audit", _audit)
    add_command_with_config("compact", _compact)

    stream = add_command_with_config("stream", _stream)
    stream.add_argument("name", nargs="?", default="main", choices=STREAMS)
    stream.add_argument(
        "--data", help="folder with the table that the stream needs besides the topic"
    )

    dashboard = add_command_with_config("dashboard", _dashboard)
    dashboard.add_argument(
        "--data",
        help="chart the document tables in this folder, not the stream's collections",
    )
    dashboard.add_argument(
        "--interval",
        type=float,
        default=REFRESH_SECONDS,
        help="seconds between refreshes",
    )
    dashboard.add_argument("--once", action="store_true", help="refresh once and end")

    snapshot = add_command_with_config("snapshot", _snapshot)
    snapshot.add_argument("--data", required=True, help="a new folder for the tables")
    snapshot.add_argument(
        "--logs", help="folder with a subfolder of log files per component"
    )
    snapshot.add_argument(
        "--serving",
        action="store_true",
        help="read the store and the collections from the mirrors",
    )

    add_command("stale", _stale).add_argument(
        "--out", required=True, help="an output folder"
    )
    add_command("list", _list)
    run = add_command("run", _run)
    run.add_argument("job", choices=catalog.JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--out", help="folder for the job's tables and its result")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def _produce(options: argparse.Namespace) -> None:
    """Publish the fetched profiles to the topic."""
    config = load_config(options.config)
    publish_fetched(build_session(config.spark), options.data, config.topic)


def _stream(options: argparse.Namespace) -> None:
    """Consume the topic. The main stream writes to the store, collections and quarantine, with health monitoring."""
    run_stream, table = STREAMS[options.name]
    if table and not options.data:
        raise SystemExit(
            f"the stream {options.name} needs --data, a folder with {table}.parquet"
        )
    config = load_config(options.config)
    spark = build_session(config.spark)
    if table is None:
        run_stream(spark, config)
    elif table == "subject_requests":
        run_stream(
            spark, config, FolderTopic(table_path(options.data, table), table=table)
        )
    else:
        run_stream(spark, config, read_validated_table(spark, options.data, table))


def _audit(options: argparse.Namespace) -> None:
    """Audit every message delivered on the topic until it is drained."""
    config = load_config(options.config)
    _show(
        run_audit_stream(
            build_session(config.spark), replace(config, schedule=Schedule())
        )
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact a drained stream's store to drop deleted rows, and list the directories that can then be removed."""
    config = load_config(options.config)
    for stale_dir in ProfileStore(
        build_session(config.spark), config.out_dir
    ).compact():
        print(stale_dir)


def _dashboard(options: argparse.Namespace) -> None:
    """Keep the dashboard's chart tables up to date."""
    config = load_config(options.config)
    spark = build_session(config.spark)
    dashboard = Dashboard(spark, config.out_dir)
    while True:
        next_refresh = time.monotonic() + options.interval
        documents = (
            read_documents(spark, options.data)
            if options.data
            else CollectionsSink(spark, config.out_dir).read()
        )
        _show(
            dashboard.refresh(documents).filter("caption is not null").select("caption")
        )
        if options.once:
            return
        time.sleep(max(next_refresh - time.monotonic(), 0))


def _snapshot(options: argparse.Namespace) -> None:
    """Copy the deployment's topic, outputs, progress and logs into input tables for the jobs."""
    config = load_config(options.config)
    write_snapshot(
        build_session(config.spark), config, options.data, options.logs, options.serving
    )


def _stale(options: argparse.Namespace) -> None:
    """List directories superseded by later writes. Their owner can remove them while the streams are drained."""
    for stale_dir in find_stale_folders(build_session(), options.out):
        print(stale_dir)


def _list(options: argparse.Namespace) -> None:
    """List the jobs with their parameters."""
    for subject, jobs in catalog.JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            defaults = "".join(
                f" [{name}={value}]" for name, value in catalog.parameters(job).items()
            )
            print(
                f"  {job.__name__}{defaults}\n      {catalog.get_job_description(job)}"
            )


def _run(options: argparse.Namespace) -> None:
    """Run one job and show the first rows of its result. With --out, the whole result is written there."""
    job = catalog.JOBS[options.job]
    job_kwargs = dict(_parse_job_parameter(job, setting) for setting in options.set)
    if catalog.accepts_out_dir(job):
        job_kwargs["out_dir"] = options.out
    spark_conf = dict(setting.partition("=")[::2] for setting in options.conf)
    result = job(build_session(spark_conf), options.data, **job_kwargs)
    _show(
        publish(result, f"{options.out}/results/{options.job}")
        if options.out
        else result
    )


def _parse_job_parameter(job: catalog.Job, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    defaults = catalog.parameters(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
        )
    convert = (
        date.fromisoformat if isinstance(defaults[name], date) else type(defaults[name])
    )
    try:
        return name, convert(raw_value)
    except ValueError:
        raise SystemExit(
            f"{name} takes a value like {defaults[name]}, not {raw_value!r}"
        ) from None


def _show(rows: DataFrame) -> None:
    rows.show(truncate=60)
