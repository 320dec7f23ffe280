"""Tests for reading log files and checkpoint directories as input tables. All files are synthetic test data."""

import json
import os
from datetime import UTC

import pytest

from rosterflow.session import session_settings
from rosterflow.sources.files import read_kafka_progress, read_log_files
from tests.builders import START, at
from tests.compare import collect_sorted

START_SECONDS = int(START.replace(tzinfo=UTC).timestamp())


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "store/node 1/long.log": [
            f"zeile {number} ä" * (number % 4) for number in range(3000)
        ],
        "store/short.log": ["one", "", "three"],
        "producer/short.log": ["one"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        rows = read_log_files(spark, str(tmp_path)).collect()
    for name, lines in lines_by_file.items():
        actual = sorted(
            row[1:] for row in rows if row.log_file.endswith(name.replace(" ", "%20"))
        )
        assert actual == [
            (line_no, name.partition("/")[0], text)
            for line_no, text in enumerate(lines, start=1)
        ]
    assert len(rows) == sum(map(len, lines_by_file.values()))


def test_missing_log_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log_files(spark, str(tmp_path / "missing"))


def test_reads_planned_and_committed_batches_from_checkpoint(spark, tmp_path):
    def write_log_entry(
        log_name: str, batch_id: int, seconds: int, *lines: dict
    ) -> None:
        path = tmp_path / log_name / str(batch_id)
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(["v1", *map(json.dumps, lines)]))
        os.utime(path, (START_SECONDS + seconds,) * 2)

    def write_offsets(batch_id: int, seconds: int, end_offsets: dict) -> None:
        metadata = {
            "batchWatermarkMs": 0,
            "batchTimestampMs": (START_SECONDS + seconds) * 1000,
            "conf": {},
        }
        write_log_entry(
            "offsets",
            batch_id,
            seconds,
            metadata,
            {"user_profiles": end_offsets, "another_topic": {"0": 1}},
        )

    write_offsets(0, 5, {"0": 40})
    assert collect_sorted(read_kafka_progress(spark, str(tmp_path))) == [
        (0, 0, 40, at(5), None)
    ]
    write_log_entry("commits", 0, 7, {"nextBatchWatermarkMs": 0})
    write_offsets(1, 9, {"0": 45, "3": 2**40})
    assert collect_sorted(read_kafka_progress(spark, str(tmp_path))) == [
        (0, 0, 40, at(5), at(7)),
        (1, 0, 45, at(9), None),
        (1, 3, 2**40, at(9), None),
    ]
