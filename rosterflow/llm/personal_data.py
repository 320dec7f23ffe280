"""PII detection using rules and pattern bootstrapping (Agichtein and Gravano, 2000). Spark SQL only.

Values matched by a rule are the seeds. The context words around each candidate value are its patterns,
forming a bipartite graph of patterns and values. A pattern is trusted if most of its values are labeled
with one kind, and a value is labeled if it mostly occurs in trusted patterns. The two steps alternate,
so "call me on", learned from international numbers, finds local ones, which in turn yield more patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.expressions import let, merged_spans
from rosterflow.llm.identifiers import (
    RULES,
    SECRET,
    extract_candidates,
    may_contain_identifiers,
    find_rule_spans,
)
from rosterflow.llm.scratch import Scratch
from rosterflow.llm.tables import (
    document_key,
    key_by_document,
    text_hash,
    text_or_empty,
)
from rosterflow.operators.joins import Lookup, lookup_join, split_by_key_filter
from rosterflow.session import materialize

IDENTIFIER = "identifier"
PII_KINDS = (*(rule.kind for rule in RULES), SECRET, IDENTIFIER)

_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence settings and the maximum number of bootstrapping iterations.

    A pattern's confidence is the summed confidence of its values of the dominant kind, divided by its
    total value count. Unlabeled values are weighted by `unknown_weight` in that count, and `doubt` is
    added as a smoothing term so that a few occurrences are not enough to trust a pattern.
    """

    iterations: int = 4
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the PII `spans` (`start`, `end`, `kind`) in the full text of each row.

    The kinds `email`, `ip`, `card` and `phone` come from the rules, `secret` is a credential, and
    `identifier` is a value found by bootstrapping or listed in the optional `seeds` (`value`, `kind`).
    Spans are sorted by start, then by kind in the order above; spans of different kinds may overlap.
    A null or empty text has no spans. Duplicate rows each get a result but add no evidence for a
    pattern. Other columns are ignored, and empty input returns no rows. The texts are never shuffled.
    """
    texts = docs.select(document_key(text_hash()), text_or_empty().alias("text"))
    scan = F.struct(
        find_rule_spans(F.col("text")).alias("spans"),
        extract_candidates(F.col("text")).alias("mentions"),
    )
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        scanned = scratch.keep(
            texts.select(
                "key",
                F.when(may_contain_identifiers(F.col("text")), scan).alias("scan"),
            )
        )
        mentions = scanned.select("key", F.inline("scan.mentions"))
        identifiers = Lookup.of(
            _bootstrap_identifiers(mentions, seeds, settings, scratch)
        )
        is_rule_match = (
            F.col("seed").isin(*(rule.kind for rule in RULES)).eqNullSafe(True)
        )
        unmatched_mentions = mentions.filter(~is_rule_match).select(
            "key", "start", "end", "value"
        )
        extra_spans = (
            lookup_join(unmatched_mentions, identifiers, ["value"], ["key", "start"])
            .groupBy("key")
            .agg(F.collect_set(F.struct("start", "end", "kind")).alias("added"))
        )
        spans = F.flatten(F.array_compact(F.array("scan.spans", "added")))
        return materialize(
            scanned.join(extra_spans, "key", "left").select(
                "key.*", _sort_spans(spans).alias("spans")
            )
        )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `docs` with each span from `find_personal_data` replaced by a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null. Rules are
    applied map-side, so only texts with a credential or a discovered value, plus the key filter's false
    positives, are shuffled for the join with their spans.
    """
    detections = find_personal_data(docs, seeds, settings)
    non_rule_detections = detections.filter(
        F.exists("spans", lambda span: span["kind"].isin(SECRET, IDENTIFIER))
    )
    spans_by_key = non_rule_detections.select(document_key(), "spans")
    unmatched, candidates = split_by_key_filter(
        key_by_document(docs), spans_by_key, ["key"]
    )
    joined = unmatched.unionByName(
        candidates.join(spans_by_key.distinct(), "key", "left"),
        allowMissingColumns=True,
    )

    text = F.col("row.text")
    doc_spans = F.coalesce(
        "spans", F.when(may_contain_identifiers(text), find_rule_spans(text))
    )
    redacted = let(
        doc_spans,
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return joined.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return `value` and span `kind` for credentials, user-supplied seeds and discovered identifiers."""
    occurrences = mentions.select("value", "seed", F.lit(1).alias("n"))
    if seeds is not None:
        user_seeds = seeds.select(
            F.col("value").cast("string"),
            F.coalesce("kind", F.lit(IDENTIFIER)),
            F.lit(0),
        )
        occurrences = occurrences.union(user_seeds)
    is_listed = F.min("n") == 0
    value_stats = scratch.keep(
        occurrences.groupBy("value").agg(
            F.min("seed").alias("seed"),
            F.sum("n").alias("n"),
            is_listed.alias("is_listed"),
        )
    )
    contexts = mentions.select("value", F.explode("patterns").alias("pattern"))
    pair_counts = scratch.keep(contexts.groupBy("value", "pattern").count())
    share = (F.col("count") / F.col("n")).alias("share")
    graph = scratch.keep(
        pair_counts.join(value_stats, "value").select("pattern", "value", "seed", share)
    )

    is_secret = F.col("seed") == SECRET
    known_values = value_stats.filter(is_secret | F.col("is_listed"))
    kind = F.when(is_secret, SECRET).otherwise(IDENTIFIER).alias("kind")
    return known_values.select("value", kind).union(
        _propagate_labels(graph, settings).select("value", F.lit(IDENTIFIER))
    )


def _propagate_labels(graph: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return `value`, `kind` and `confidence` for non-seed values labeled by trusted patterns.

    An edge's `share` is the fraction of the value's mentions that occur in the pattern.
    """
    learned = Lookup.of(
        graph.select(
            "value", F.col("seed").alias("kind"), F.col("share").alias("confidence")
        ).limit(0)
    )
    unseeded_edges = graph.filter(F.col("seed").isNull())
    evidence = F.col("share") * F.col("confidence")
    noisy_or = F.round(1 - F.product(1 - evidence), 9)
    for _ in range(settings.iterations):
        labeled_edges = lookup_join(graph, learned, ["value"], ["pattern"], "left")
        trusted_patterns = Lookup.of(
            _select_confident_patterns(labeled_edges, settings)
        )
        scored = (
            lookup_join(unseeded_edges, trusted_patterns, ["pattern"], ["value"])
            .groupBy("value")
            .agg(
                F.max(F.struct(evidence, "kind"))["kind"].alias("kind"),
                noisy_or.alias("confidence"),
            )
        )
        previous = learned
        learned = Lookup.of(
            scored.filter(F.col("confidence") >= settings.min_confidence)
        )
        if learned.row_count == previous.row_count:
            break
    return learned.rows


def _select_confident_patterns(
    labeled_edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    value_confidence = F.when(F.col("seed").isNotNull(), 1.0).otherwise(
        F.coalesce("confidence", F.lit(0.0))
    )
    by_kind = labeled_edges.groupBy(
        "pattern", F.coalesce("seed", "kind").alias("kind")
    ).agg(
        F.round(F.sum(value_confidence), 9).alias("support"),
        F.count("*").alias("values"),
    )
    weight = F.when(F.col("kind").isNull(), settings.unknown_weight).otherwise(1.0)
    dominant = F.max(F.struct("support", "kind"))
    confidence = dominant["support"] / (
        F.sum(weight * F.col("values")) + settings.doubt
    )
    scored = by_kind.groupBy("pattern").agg(
        dominant["kind"].alias("kind"), confidence.alias("confidence")
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence)


def _sort_spans(spans: Column) -> Column:
    def sort_key(span: Column) -> Column:
        return span["start"] * len(PII_KINDS) + F.array_position(
            F.lit(list(PII_KINDS)), span["kind"]
        )

    return F.array_sort(
        spans,
        lambda left, right: F.signum(sort_key(left) - sort_key(right)).cast("int"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing.

    Each slice is prefixed with a byte order mark so that its first character is never consumed as one.
    """

    def replace_spans(utf32: Column, merged: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            preceding_text = decode_slice(
                F.coalesce(F.get(merged, i - 1)["end"], F.lit(0)), span["start"]
            )
            return F.concat(
                preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
            )

        tail = decode_slice(
            F.element_at(merged, -1)["end"], F.shiftright(F.length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(merged, render_span), ""), tail)

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda utf32: let(
            merged_spans(spans), lambda merged: replace_spans(utf32, merged)
        ),
    )
