"""Pack conversations into training windows within a token budget, using only Spark SQL.

The chat template is `<|turn|>role<|text|>text<|end|>`. Prefix sums of token counts determine spans of
whole turns. Every window begins with the conversation's system turn, and later windows repeat a few
turns of history. The loss mask covers an assistant's text only in the window where it first appears.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import floor_div
from rosterflow.llm.expressions import array_sum, let, prefix_sums
from rosterflow.llm.tables import text_or_empty
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.sequences import (
    NUMBERS_PER_BLOCK,
    BlockedOrdering,
    running_sum,
)

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# The template's own markers, and those that common tokenizers would also read as control tokens.
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_MARKER_TOKENS = 3
_NULL_TURN_SENTINEL = (1 << 63) - 1


def estimated_tokens(text: Column) -> Column:
    """Estimate subword tokens conservatively: one per four letters, per digit, and per other visible character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\S|\n"))


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits, measured by `count_tokens`: `tokens` in total, including up to `history_tokens` of history.

    Conversations are packed in parts of `part_tokens` to bound how much of one a task holds in memory.
    """

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    part_tokens: int = 1 << 18
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens <= self.part_tokens:
            raise ValueError(
                "the history must be smaller than a window, and a window no larger than a part"
            )


def escape_control_strings(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return F.regexp_replace(text, _control_pattern(""), r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse `escape_control_strings`."""
    return F.regexp_replace(text, _control_pattern(r"\\"), "$1")


def format_chats(turns: DataFrame, budget: TokenBudget = TokenBudget()) -> DataFrame:
    """Build training windows from conversation rows with `conv_id`, `turn`, `role` and `text`.

    Each window has the sort keys `conv_id`, `part` and `window`, plus `text`, `loss_spans` (in code
    points), `n_tokens` and `n_repeated` (the number of leading turns repeated from earlier windows). Turns are
    never truncated: one that doesn't fit alongside the system turn gets a window flagged `over_budget`.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers sort last,
    and ties are broken by role and text. Duplicate rows are kept as separate turns. Other columns are ignored,
    and empty input produces no windows.
    """
    normalized_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    n_tokens = (
        budget.count_tokens(escape_control_strings(F.col("role")))
        + budget.count_tokens(escape_control_strings(F.col("text")))
        + _MARKER_TOKENS
    )
    turn_struct = F.struct(
        "turn",
        "role",
        "text",
        "is_new",
        (~F.col("may_open")).alias("is_later"),
        "tokens",
    )
    parts_df = (
        _split_conversations(
            normalized_df.withColumn("tokens", n_tokens.cast("long")), budget
        )
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .filter(F.array_contains("turns.is_new", True))
    )
    packed = let(
        F.col("turns"),
        lambda part: let(
            prefix_sums(part["tokens"]),
            lambda offsets: _pack_windows(part, offsets, budget),
        ),
    )
    windows_df = parts_df.select(
        "conversation.conv_id", "part", F.posexplode(packed).alias("window", "content")
    )
    return windows_df.select(
        "conv_id",
        "part",
        "window",
        F.array_join(F.transform("content.turns", _written), "").alias("text"),
        let(F.col("content"), _loss_spans).alias("loss_spans"),
        "content.n_tokens",
        "content.n_repeated",
        (F.col("content.n_tokens") > budget.tokens).alias("over_budget"),
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse each window's text, adding `turns` (role and text of new turns) and `targets` (text of the loss spans)."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substring(
            F.substring_index(rendered, TEXT, 1), len(TURN) + 1, F.length(rendered)
        )
        return F.struct(
            unescape_control_strings(role).alias("role"),
            unescape_control_strings(F.substring_index(rendered, TEXT, -1)).alias(
                "text"
            ),
        )

    def extract_target(span: Column) -> Column:
        return unescape_control_strings(
            F.substring(
                "text",
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            )
        )

    new_turns = F.filter(
        F.split("text", re.escape(END)),
        lambda turn, i: (i >= F.col("n_repeated")) & (turn != ""),
    )
    return windows_df.withColumns(
        {
            "turns": F.transform(new_turns, parse_turn),
            "targets": F.transform("loss_spans", extract_target),
        }
    )


def _control_pattern(suffix: str) -> str:
    """Build a regex matching the first character of a control string at any escape depth, followed by `suffix`."""
    alternatives = "|".join(
        rf"{re.escape(control[0])}\\*+{re.escape(control[1:])}"
        for control in CONTROL_STRINGS
    )
    first_chars = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    return f"(?=[{first_chars}])(?={alternatives})(.){suffix}"


def _split_conversations(df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add `part`, `is_new` and `may_open`, replicating the system turn and recent history into later parts.

    Only conversations longer than one part need running totals, which are computed in blocks of turns.
    """
    totals_df = df.groupBy("conversation").agg(F.sum("tokens").alias("total"))
    long_lookup = Lookup.of(totals_df.filter(F.col("total") > budget.part_tokens))
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "is_new": F.lit(True),
        "may_open": F.lit(True),
    }
    if not long_lookup.row_count:
        return df.withColumns(single_part_cols)
    short_df = lookup_join(
        df, long_lookup, ["conversation"], ["turn", "text"], "anti"
    ).withColumns(single_part_cols)
    long_df = lookup_join(df, long_lookup, ["conversation"], ["turn", "text"])

    ordering = BlockedOrdering(
        ["conversation"],
        ["turn", "role", "text"],
        [floor_div(F.col("turn"), NUMBERS_PER_BLOCK)],
    )
    start = F.col("end") - F.col("tokens")
    context_end = F.when(
        (start == 0) & (F.col("role") == "system"), F.col("total")
    ).otherwise(start + budget.history_tokens)
    source_part = floor_div(start, budget.part_tokens)
    replicated_df = running_sum(long_df, ordering, "end", F.col("tokens")).withColumn(
        "part",
        F.explode(F.sequence(source_part, floor_div(context_end, budget.part_tokens))),
    )
    flagged_df = replicated_df.withColumns(
        {"is_new": F.col("part") == source_part, "may_open": start == 0}
    )
    return short_df.unionByName(flagged_df.select(*short_df.columns))


def _pack_windows(turns: Column, offsets: Column, budget: TokenBudget) -> Column:
    """Greedily pack a part's turns into windows, each with escaped `turns`, `n_tokens` and `n_repeated`."""
    n_system = ((turns[0]["role"] == "system") & ~turns[0]["is_later"]).cast("int")
    capacity = budget.tokens - offsets[n_system]

    def start_span(new_idx: Column) -> Column:
        def fits_budget(first_idx: Column) -> Column:
            history_fits = (
                offsets[new_idx] - offsets[first_idx] <= budget.history_tokens
            )
            return (first_idx == new_idx) | (
                history_fits
                & (F.get(offsets, new_idx + 1) - offsets[first_idx] <= capacity)
            )

        first_idx = F.array_min(
            F.filter(
                F.sequence(
                    F.greatest(new_idx - budget.history_turns, n_system), new_idx
                ),
                fits_budget,
            )
        )
        return F.struct(first_idx.alias("first"), new_idx.alias("new"))

    def add_turn(spans: Column, turn_idx: Column) -> Column:
        last_span = F.element_at(spans, -1)
        overflows = (turn_idx > last_span["new"]) & (
            offsets[turn_idx + 1] - offsets[last_span["first"]] > capacity
        )
        return F.when(
            overflows, F.concat(spans, F.array(start_span(turn_idx)))
        ).otherwise(spans)

    def build_window(spans: Column, span: Column, window_idx: Column) -> Column:
        end_idx = F.coalesce(F.get(spans, window_idx + 1)["new"], F.size(turns))
        window_turns = F.concat(
            F.slice(turns, 1, n_system),
            F.slice(turns, span["first"] + 1, end_idx - span["first"]),
        )
        is_first_window = (window_idx == 0) & turns[0]["is_new"]
        return F.struct(
            F.transform(window_turns, _escape_turn).alias("turns"),
            (offsets[n_system] + offsets[end_idx] - offsets[span["first"]]).alias(
                "n_tokens"
            ),
            F.when(is_first_window, 0)
            .otherwise(n_system + span["new"] - span["first"])
            .alias("n_repeated"),
        )

    n_replicated = array_sum(
        F.transform(turns, lambda turn: (~turn["is_new"]).cast("int"))
    ).cast("int")
    initial_spans = F.array(let(F.greatest(n_replicated, n_system), start_span))
    all_spans = F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), initial_spans, add_turn
    )
    return let(
        all_spans,
        lambda spans: F.transform(spans, lambda span, i: build_window(spans, span, i)),
    )


def _escape_turn(turn: Column) -> Column:
    return F.struct(
        escape_control_strings(turn["role"]).alias("role"),
        escape_control_strings(turn["text"]).alias("text"),
    )


def _written(turn: Column) -> Column:
    return F.concat(F.lit(TURN), turn["role"], F.lit(TEXT), turn["text"], F.lit(END))


def _loss_spans(window: Column) -> Column:
    def build_spans(char_offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            end = char_offsets[i + 1] - len(END)
            is_target = (turn["role"] == "assistant") & (i >= window["n_repeated"])
            return F.when(
                is_target,
                F.struct(
                    (end - F.length(turn["text"])).alias("start"), end.alias("end")
                ),
            )

        return F.filter(F.transform(window["turns"], build_span), F.isnotnull)

    return let(
        prefix_sums(
            F.transform(window["turns"], lambda turn: F.length(_written(turn)))
        ),
        build_spans,
    )
