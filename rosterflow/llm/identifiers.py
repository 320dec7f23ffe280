"""Locate identifiers in text: rule-based matches for known kinds, and candidates for all others.

Everything here is a Spark SQL expression. Positions are zero-based code point offsets with exclusive ends.
The patterns are possessive and don't restart inside a run, so they take linear time on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.llm.expressions import array_sum, let, prefix_sums

SECRET = "secret"

# Matches a word containing a digit or @, or groups of digits. A colon, quote, bracket or equals sign ends the match.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9_.%+@/-])(?=[A-Za-z_.%+/-]*+[0-9@])[_.%+@/-]*+[A-Za-z0-9]++"
    r"(?:(?:[_.%+@/-]++|(?<=[0-9])[ ()]{1,2}+(?=[0-9]))[A-Za-z0-9]++)*+"
)
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 40

# Published formats of AWS access keys and GitHub tokens, and keywords that precede a credential.
_API_KEY_PATTERN = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})$"
_SECRET_CONTEXT_PATTERN = (
    r"""(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?\z"""
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes_luhn_check(digits: Column) -> Column:
        checksum = array_sum(
            F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn_check)


class IdentifierRule(NamedTuple):
    """Detects one kind of identifier as the valid leftmost matches of `pattern`. Every match must contain `clue`."""

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]


RULES = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    IdentifierRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_valid_ipv4
    ),
    IdentifierRule("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_valid_card_number),
    IdentifierRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


def may_contain_identifiers(text: Column) -> Column:
    """Check whether the text contains a digit or @, which every rule match and candidate requires."""
    return text.rlike("[0-9@]")


def find_rule_spans(text: Column) -> Column:
    """Return the `start`, `end` and `kind` of every valid rule match, in rule order."""

    def apply_rule(rule: IdentifierRule) -> Column:
        def build_span(
            start: Column, value: Column, before: Column, after: Column
        ) -> Column:
            return F.when(
                rule.is_valid(value),
                _make_span(start, value).withField("kind", F.lit(rule.kind)),
            )

        return F.when(
            text.contains(rule.clue), _map_matches(text, rule.pattern, build_span)
        ).otherwise(F.array())

    return F.concat(*map(apply_rule, RULES))


def extract_candidates(text: Column) -> Column:
    """Extract candidate identifiers as structs of `start`, `end`, `value`, `seed` and context `patterns`.

    `seed` is the kind assigned by a rule, or null. A pattern consists of one or two words before the value,
    or one word after it, plus the intervening punctuation and a placeholder for the value's coarse shape.
    """

    def build_candidate(
        start: Column, value: Column, before: Column, after: Column
    ) -> Column:
        def build_struct(left: Column) -> Column:
            right = _normalize_context(F.left(after, F.lit(_CONTEXT_CHARS)))
            span = (
                _make_span(start, value)
                .withField("value", value)
                .withField("seed", _classify_seed(value, left))
            )
            return span.withField(
                "patterns", _extract_context_patterns(value, left, right)
            )

        meets_min_length = F.length(value) >= _MIN_CANDIDATE_CHARS
        return F.when(
            meets_min_length,
            let(
                _normalize_context(F.right(before, F.lit(_CONTEXT_CHARS))), build_struct
            ),
        )

    return _map_matches(text, _CANDIDATE_PATTERN, build_candidate)


def _map_matches(
    text: Column, pattern: str, func: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Apply `func` to each match's start, its value, and the unmatched text before and after it. Drop null results."""

    def map_with_offsets(matches: Column, gaps: Column) -> Column:
        def apply_func(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda value, i: func(
                    ends[i + 1] - F.length(value), value, gaps[i], gaps[i + 1]
                ),
            )

        return let(
            prefix_sums(
                F.transform(
                    matches, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            ),
            apply_func,
        )

    def map_and_drop_nulls(matches: Column) -> Column:
        results = let(
            F.split(text, pattern), lambda gaps: map_with_offsets(matches, gaps)
        )
        return F.when(F.size(matches) > 0, F.filter(results, F.isnotnull)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), map_and_drop_nulls)


def _make_span(start: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), (start + F.length(value)).alias("end"))


def _normalize_context(context: Column) -> Column:
    return F.regexp_replace(F.lower(context), r"\s+", " ")


def _classify_seed(value: Column, left: Column) -> Column:
    rule_kinds = (
        F.when(
            F.exists(
                F.regexp_extract_all(value, F.lit(rule.pattern), 0), rule.is_valid
            ),
            rule.kind,
        )
        for rule in RULES
    )
    return F.coalesce(
        *rule_kinds,
        F.when(
            value.rlike(_API_KEY_PATTERN) | left.rlike(_SECRET_CONTEXT_PATTERN), SECRET
        )
    )


def _extract_context_patterns(value: Column, left: Column, right: Column) -> Column:
    def extract_words(context: Column, pattern: str) -> Column:
        return F.get(F.regexp_extract_all(context, F.lit(pattern), 0), 0)

    shape = (
        F.when(value.contains("@"), "<handle>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    one_word = r"^\P{L}*+\p{L}++"
    two_words = r"^(?:\P{L}*+\p{L}++){2}"
    left_patterns = (
        F.concat(F.reverse(extract_words(F.reverse(left), pattern)), shape)
        for pattern in (one_word, two_words)
    )
    return F.filter(
        F.array(*left_patterns, F.concat(shape, extract_words(right, one_word))),
        F.isnotnull,
    )
