"""Tests for chat formatting. All conversations in this file are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterflow.llm.chat import (
    CONTROL_STRINGS,
    TokenBudget,
    escape_control_strings,
    format_chats,
    parse_windows,
    unescape_control_strings,
)
from rosterflow.llm.jobs import chat_digests
from rosterflow.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_df,
    physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(rows: list[tuple]) -> dict:
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(turns), transcript_digest, len(loss_text), loss_digest)
    return digests


def collect_digests(turns_df) -> dict:
    return {
        conv_id: row[1:5]
        for conv_id, row in collect_by_key(chat_digests(turns_df), "conv_id").items()
    }


def word_count(text):
    return F.regexp_count(text, F.lit(r"\S+"))


def test_conversations_round_trip_through_windows_without_python_udfs(
    spark, sample_data
):
    turns_df = read_corpus(spark, sample_data, "conversations")
    assert collect_digests(turns_df) == reference_digests(
        [tuple(row.values()) for row in read_table_rows(sample_data, "conversations")]
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(format_chats(turns_df)))


def test_later_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    messages = [
        ("system", "s"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "a2"),
    ]
    messages.append(("user", "w " * 30))
    turns_df = make_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA
    )
    budget = TokenBudget(tokens=20, history_tokens=10, count_tokens=word_count)
    first, second, third = (
        parse_windows(format_chats(turns_df, budget)).orderBy("window").collect()
    )
    assert (first.n_tokens, first.n_repeated, first.targets, first.turns) == (
        20,
        0,
        ["a1"],
        messages[:4],
    )
    assert second.text == "".join(
        f"<|turn|>{role}<|text|>{text}<|end|>"
        for role, text in [messages[0], *messages[2:5]]
    )
    assert (second.n_tokens, second.n_repeated, second.targets, second.over_budget) == (
        20,
        3,
        ["a2"],
        False,
    )
    assert (third.n_repeated, third.turns, third.over_budget) == (1, messages[5:], True)


@pytest.mark.parametrize("part_tokens", [150, 1 << 18], ids=["in parts", "whole"])
def test_windows_respect_token_budget_and_emit_each_turn_once(spark, part_tokens):
    rng, rows = random.Random(0), [
        (0, -1, "system", "be brief"),
        (2, 0, "system", "alone"),
    ]
    for conv_id, n_turns in ((0, 150), (1, 150), (3, 3)):
        lengths = rng.choices([0, 1, 3, 8, 20, 400], [2, 5, 5, 5, 3, 1], k=n_turns)
        rows += [
            (conv_id, 1000 * n, ("user", "assistant")[n % 2], generate_text(n, count))
            for n, count in enumerate(lengths)
        ]
    budget = TokenBudget(
        tokens=60,
        history_tokens=20,
        history_turns=2,
        part_tokens=part_tokens,
        count_tokens=word_count,
    )
    windows = sorted(
        parse_windows(format_chats(make_df(spark, rows, TURN_SCHEMA), budget)).collect()
    )
    assert [(window.conv_id, *turn) for window in windows for turn in window.turns] == [
        (conv_id, role, text) for conv_id, _, role, text in sorted(rows)
    ]
    for window in windows:
        assert window.targets == [
            turn.text for turn in window.turns if turn.role == "assistant"
        ]
        assert (
            window.n_tokens == len(re.findall(r"<\|\w+\|>|\w+", window.text))
            and window.n_repeated <= 3
        )
        assert (
            window.n_tokens <= 60
            or sum(turn.role != "system" for turn in window.turns) == 1
        )
        assert window.text.startswith("<|turn|>system") == (window.conv_id in (0, 2))
    part_boundary_windows = [
        window
        for window in windows
        if window.conv_id == 1 and window.part and not window.window
    ]
    assert any(window.n_repeated for window in part_boundary_windows) == (
        part_tokens == 150
    )


def test_escaping_removes_all_control_strings_and_is_reversible(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "|end|>",
        "/s>",
        "INST]",
        "$1",
        "x",
        "\n",
    ]
    texts_df = make_df(
        spark,
        [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)],
        "text string",
    )
    for text, escaped, restored in texts_df.select(
        "text",
        escape_control_strings(texts_df.text),
        unescape_control_strings(escape_control_strings(texts_df.text)),
    ).collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_nulls_ties_duplicates_and_long_turns_round_trip(spark):
    rows = [
        (1, i, "assistant", text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 300_000), "<|end", "<"]
        )
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, None, "assistant", "last"),
        (2, 1, None, "<|end|><|turn|>"),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [
        (3, 0, "<|text|>\n", "</s>[INST] ok [/INST]")
    ]
    assert collect_digests(
        with_clashing_columns(make_df(spark, rows, TURN_SCHEMA))
    ) == reference_digests(rows)


def test_empty_input_returns_no_windows_and_invalid_budget_raises(spark):
    assert format_chats(make_df(spark, [], TURN_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        TokenBudget(tokens=100, history_tokens=100)
