"""Pretrained tokenizer files, read once on the driver and shipped to executors with the tasks."""

import os
from pathlib import Path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, or `default_name` under `$TOKENIZER_DIR` if no path is given."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()
