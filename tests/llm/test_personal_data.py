"""All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import random
import re

from rosterflow.llm.jobs import personal_data_spans
from rosterflow.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.plans import work_done

RULE_KINDS = ["email", "ip", "card", "phone"]


def reference_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in zip(RULE_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_discovered_identifiers(spark, texts: list[str], **options) -> set[str]:
    rows = find_personal_data(documents(spark, texts), **options).collect()
    return {
        texts[row.doc_id][start:end]
        for row in rows
        for start, end, kind in row.spans
        if kind == "identifier"
    }


def make_bootstrap_corpus() -> list[str]:
    """Build a corpus that requires two bootstrap iterations.

    International numbers seed the "ring me on" pattern, which discovers the local numbers.
    Those seed the "desk line" pattern, which discovers one more number.
    """
    local_numbers = [f"555-01{n:02}" for n in range(24)]
    lines = [f"ring me on +44 20 7946 0{n:03}" for n in range(200)] + [
        f"ring me on {number}" for number in local_numbers
    ] * 4
    lines += [f"desk line: {number}" for number in [*local_numbers, "555-0199"]] + [
        f"order number 10000{n}" for n in range(9)
    ]
    return [
        f"{generate_text(n, 3)} {line} {generate_text(1000 + n, 3)}"
        for n, line in enumerate(lines)
    ]


def test_corpus_spans_match_reference_rules(spark, sample_data):
    actual = collect_by_key(personal_data_spans(spark, sample_data))
    for doc in read_table_rows(sample_data, "documents"):
        row, spans = actual[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[2] == kind for span in spans)
            for kind in RULE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(RULE_KINDS))
        ] == serialized_spans


def test_rules_match_reference_regexes_on_fuzzed_text(spark):
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "255",
        "256",
        "007",
        "(",
        "é",
        "😀",
        "\n",
        "1.2.3.4",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
        "99999999999",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=25)) for _ in range(500)),
    ]
    actual = collect_by_key(find_personal_data(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in actual[doc_id].spans if span.kind in RULE_KINDS
        ] == reference_pii_spans(text), text


def test_redaction_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a.b" * 70_000 + " 1",
        "+1" + "(" * 200_000,
    ]
    texts = [f"{run} x ann@example.org" for run in runs] + ["é 192.0.2.1 " * 20_000]
    actual = collect_by_key(redact_personal_data(documents(spark, texts)))
    assert [actual[n].text for n in range(len(texts))] == [
        f"{run} x [EMAIL]" for run in runs
    ] + ["é [IP] " * 20_000]


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark, either_join):
    assert collect_discovered_identifiers(spark, make_bootstrap_corpus()) == {
        f"555-01{n:02}" for n in [*range(24), 99]
    }


def test_single_bootstrap_iteration_stops_before_second_pattern(spark):
    actual = collect_discovered_identifiers(
        spark, make_bootstrap_corpus(), settings=BootstrapConfig(iterations=1)
    )
    assert actual == {f"555-01{n:02}" for n in range(24)}


def test_custom_seeds_bootstrap_new_kind_and_duplicates_add_no_evidence(spark):
    texts = [f"staff badge QX-{n:04} {generate_text(n, 2)}" for n in range(20)]
    texts += ["write to 192.0.2.1"] * 50 + ["write to 20231231"]
    seeds_df = make_df(
        spark, [(f"QX-{n:04}", "badge") for n in range(14)], "value string, kind string"
    )
    assert collect_discovered_identifiers(spark, texts, seeds=seeds_df) == {
        f"QX-{n:04}" for n in range(20)
    }


def test_redaction_preserves_rows_and_columns(spark):
    cases = {
        "﻿😀 ann@example.org﻿and 192.0.2.1": "﻿😀 [EMAIL]﻿and [IP]",
        "+1 202 555 0143@example.org, password=hunter2x": "[PHONE], password=[SECRET]",
        "Version 2.0 of 4111 1111 1111 1112": "Version 2.0 of 4111 1111 1111 1112",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = with_clashing_columns(
        make_df(
            spark, [(None, text, None, None) for text in cases] * 2, DOCUMENT_SCHEMA
        )
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    actual = sorted(
        ((row.text, row.spans, row.key) for row in redacted_df.collect()), key=repr
    )
    assert actual == sorted(
        [(text, "mine", "mine") for text in cases.values()] * 2, key=repr
    )


def test_redacts_discovered_identifiers_and_rule_matches(spark, either_join):
    texts = ["ring me on 555-0100 or ann@example.org", *make_bootstrap_corpus()]
    actual = collect_by_key(redact_personal_data(documents(spark, texts)))
    assert actual[0].text == "ring me on [IDENTIFIER] or [EMAIL]"
    assert len(actual) == len(texts) and not any(
        "555-" in row.text or "+44" in row.text for row in actual.values()
    )


def test_rule_only_redaction_does_not_shuffle_texts(spark, either_join):
    texts = [generate_text(n, 2000) for n in range(100)]
    docs_df = documents(
        spark,
        [f"{text} 1999 ann@example.org" for text in texts] + ["password=hunter2x"],
    )
    with work_done(spark) as metrics:
        actual = collect_by_key(redact_personal_data(docs_df))
    *redacted, credential = (actual[n].text for n in sorted(actual))
    assert (
        redacted == [f"{text} 1999 [EMAIL]" for text in texts]
        and credential == "password=[SECRET]"
    )
    assert metrics["bytes_shuffled"] < sum(map(len, texts)) / 10


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
