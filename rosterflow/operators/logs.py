"""Parse fetcher, producer, consumer and store logs into multiline entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.keyed import min_row_per_key
from rosterflow.operators.sequences import order_by_counter, running_max

# An entry starts with a timestamp, followed by the level as " - LEVEL - " or " [LEVEL] ".
_ENTRY_PREFIX_PATTERN = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}(?: - [A-Z]+ - | \[[A-Z]+\] )"
)
_TIMESTAMP_LENGTH = 23


def split_log_prefix(lines: DataFrame) -> DataFrame:
    """Split each line into `prefix` (null unless the line starts an entry) and the remaining `text`."""
    prefixed = lines.withColumn(
        "prefix", F.regexp_extract("line_text", _ENTRY_PREFIX_PATTERN, 0)
    )
    return prefixed.select(
        "log_file",
        "line_no",
        "component",
        F.nullif(F.col("prefix"), F.lit("")).alias("prefix"),
        F.substr("line_text", F.length("prefix") + 1).alias("text"),
    )


def logged_at(prefix: Column) -> Column:
    """Parse the timestamp in an entry prefix, returning null if it is invalid."""
    timestamp_text = F.translate(F.substring(prefix, 1, _TIMESTAMP_LENGTH), ",", ".")
    return F.when(~prefix.startswith("0000"), timestamp_text.try_cast("timestamp_ntz"))


def log_level(prefix: Column) -> Column:
    """Extract the log level from an entry prefix."""
    return F.regexp_extract(prefix, "[A-Z]+", 0)


def filter_entry_start_lines(lines: DataFrame) -> DataFrame:
    """Return the split lines that start an entry, including duplicates. Much cheaper than assembling entries."""
    split_lines = split_log_prefix(lines)
    is_entry_start = F.col("prefix").isNotNull()
    return split_lines.filter(is_entry_start).union(
        min_row_per_key(split_lines, ["log_file"], ["line_no"]).filter(~is_entry_start)
    )


def get_error_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct first lines of ERROR entries that have a valid `logged_at` timestamp."""
    # Apply the cheap substring filter first because it is pushed down to the scan.
    split_lines = split_log_prefix(lines.filter(F.col("line_text").contains("ERROR")))
    error_lines = split_lines.filter(log_level(F.col("prefix")) == "ERROR").withColumn(
        "logged_at", logged_at(F.col("prefix"))
    )
    return error_lines.drop("prefix").dropna(subset="logged_at").distinct()


def with_entry_start(split_lines: DataFrame) -> DataFrame:
    """Add `opener_no` to distinct split lines: the entry's first line number, or null before a file's first prefix."""
    start_line_no = F.when(F.col("prefix").isNotNull(), F.col("line_no"))
    return running_max(
        split_lines,
        order_by_counter(["log_file"], "line_no"),
        "opener_no",
        start_line_no,
    )


def assemble_log_entries(lines: DataFrame, until: str | None = None) -> DataFrame:
    """Return one row per entry, with its continuation lines concatenated into `message`.

    Lines before a file's first prefix form one entry with no timestamp or level. Each entry is truncated
    after its first line containing `until`; later lines are dropped before aggregation.
    """
    split_lines = split_log_prefix(lines.distinct())
    if until is not None:
        is_entry_start = F.col("prefix").isNotNull()
        is_entry_end = F.col("text").contains(until)
        boundary = F.when(
            is_entry_start | is_entry_end,
            F.struct("line_no", is_entry_end.alias("ends")),
        )
        with_boundary = running_max(
            split_lines,
            order_by_counter(["log_file"], "line_no"),
            "last_event",
            boundary,
            own_row=False,
        )
        split_lines = with_boundary.filter(
            is_entry_start | ~F.col("last_event.ends").eqNullSafe(True)
        ).drop("last_event")
    entry_lines = with_entry_start(split_lines)
    grouped = entry_lines.groupBy("log_file", "opener_no").agg(
        F.sort_array(
            F.collect_list(F.struct("line_no", "component", "prefix", "text"))
        ).alias("lines")
    )
    first_line = F.get("lines", 0)
    return grouped.select(
        "log_file",
        first_line["line_no"].alias("line_no"),
        first_line["component"].alias("component"),
        logged_at(first_line["prefix"]).alias("logged_at"),
        log_level(first_line["prefix"]).alias("log_level"),
        F.size("lines").cast("long").alias("line_count"),
        F.array_join("lines.text", "\n").alias("message"),
    )
