"""Deployment configuration: source topic, outputs and checkpoint location."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from rosterflow.session import resolve_output_dir
from rosterflow.sinks.connectors import (
    CassandraServingTable,
    ParquetCollections,
    ParquetServingTable,
    Mirror,
    MongoCollections,
)
from rosterflow.sources.topic import FolderTopic, KafkaTopic, Topic, replay

_TOPIC_TYPES = {"folder": FolderTopic, "kafka": KafkaTopic}
_MIRROR_SINK_TYPES = {
    "cassandra": CassandraServingTable,
    "mongodb": MongoCollections,
    "profile_folder": ParquetServingTable,
    "collection_folder": ParquetCollections,
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and stop settings for a stream.

    With `interval_seconds`, the stream polls at that interval; otherwise it processes the available data
    and stops. `stop_after` stops it once that many micro-batches are committed. A stream that handles
    erasure requests rewrites the files containing erased records every `batches_per_purge` micro-batches.
    """

    interval_seconds: float | None = None
    stop_after: int | None = None
    batches_per_purge: int = 1440

    def purges_before(self, batch_id: int) -> bool:
        """Return whether a purge is due before this micro-batch."""
        return batch_id > 0 and batch_id % self.batches_per_purge == 0


@dataclass(frozen=True)
class Config:
    """Settings shared by all streams. Each stream checkpoints to its own subdirectory of `progress_dir`.

    If `requests` is set, the main stream applies the erasure requests that arrive there.
    `mirrors` receive a copy of the main stream's output, and `spark` holds settings for the CLI's Spark session.
    """

    topic: Topic
    out_dir: str
    progress_dir: str
    schedule: Schedule = Schedule()
    requests: FolderTopic | None = None
    mirrors: tuple[Mirror, ...] = ()
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)


def build_replay_config(
    spark: SparkSession, data_dir: str, out_dir: str | None, job_name: str
) -> Config:
    """Build a config for the job to replay the archived topic in `data_dir` until it is drained."""
    out_dir = resolve_output_dir(spark, out_dir, job_name)
    return Config(replay(spark, data_dir, out_dir), out_dir, f"{out_dir}/progress")


def load_config(path: str) -> Config:
    """Load a TOML config, expanding `${NAME}` in strings from the environment so secrets stay out of the file."""
    with open(path, "rb") as file:
        settings = _expand_env_vars(tomllib.load(file))
    try:
        settings["topic"] = _build_component(_TOPIC_TYPES, settings.get("topic", {}))
        settings["schedule"] = Schedule(**settings.get("schedule", {}))
        if "requests" in settings:
            settings["requests"] = FolderTopic(
                table="subject_requests", **settings["requests"]
            )
        settings["mirrors"] = tuple(
            _build_component(_MIRROR_SINK_TYPES, mirror)
            for mirror in settings.get("mirrors", [])
        )
        return Config(**settings)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _build_component(registry: Mapping[str, type], settings: dict[str, Any]) -> Any:
    kind = settings.pop("kind", None)
    if kind not in registry:
        raise ValueError(f"kind must be one of {', '.join(registry)}, not {kind!r}")
    return registry[kind](**settings)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as error:
        raise ValueError(
            f"the environment variable {error.args[0]} isn't set"
        ) from None
