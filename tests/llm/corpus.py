"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Inputs that have broken text operators: nulls, blanks, control and non-BMP characters, repetition and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "Two words",
    "123 456 !!!",
    "a a a a a a a a a",
    "a" * 3000,
    "\x00nul\x00 and \x1f unit\x7f",
    "﻿mark 😀 emoji 𝒳 astral nbsp line ▁ block",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ 漢字かな",
    "  leading,  doubled\r\nand trailing  \n",
    "it's <|endoftext|> <s> </s> \\ back\\slash",
]

# Column names that the operators use internally.
CLASHING_NAMES = "block bucket count group kept key label n_words place row rows score shard slot spans text_hash tokens".split()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column set to "mine" for each name in `CLASHING_NAMES`, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("mine") for name in [*CLASHING_NAMES, "a.b"]})


def words(seed: int, count: int) -> list[str]:
    """Generate random lowercase words. Different seeds produce different words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 8)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate a line of `count` space-separated random words."""
    return " ".join(words(seed, count))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a small input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the `key` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
