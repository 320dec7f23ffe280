"""Data subject requests and the identity graph that links subjects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.json_text import decode_utf8_lossy
from rosterflow.functions.personal_data import extract_pii_matches
from rosterflow.functions.text import is_filled, data_subject_key
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.profiles import get_accepted_deliveries, field, parse
from rosterflow.schemas import POSITION_COLUMNS, TEXT, TIMESTAMP, build_struct

# A subject's records dated at or before `erase_until` must be erased.
ERASURE_SCHEMA = build_struct(subject_email=TEXT, erase_until=TIMESTAMP)

# Distance between two linked subjects in the identity graph, via a direct edge or two edges through a hub.
LINK_LENGTH = 2

# Subject keys are lowercase, so they can't collide with identifiers that have this prefix.
_IDENTIFIER_PREFIX = "ID"


def filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return `subject_email` and `requested_at` for requests of the given kind, dropping those without a subject."""
    matching_requests = requests.filter(F.col("kind") == kind).select(
        data_subject_key("email").alias("subject_email"), "requested_at"
    )
    return matching_requests.dropna(subset="subject_email")


def erasures(requests: DataFrame) -> DataFrame:
    """Aggregate erasure requests by subject into a `requests` count and an `erase_until` cutoff."""
    return (
        filter_requests_by_kind(requests, "erase")
        .groupBy("subject_email")
        .agg(F.count("*").alias("requests"), F.max("requested_at").alias("erase_until"))
    )


def get_erasure_requests(requests: DataFrame) -> DataFrame:
    """Return each erasure request as an `ERASURE_SCHEMA` row. Also works on a stream."""
    return filter_requests_by_kind(requests, "erase").withColumnRenamed(
        "requested_at", "erase_until"
    )


def latest_erasures(erased: DataFrame, *figures: Column) -> DataFrame:
    """Return each subject's latest `erase_until` cutoff, with any additional aggregates in `figures`."""
    return erased.groupBy("subject_email").agg(
        F.max("erase_until").alias("erase_until"), *figures
    )


def find_messages_to_erase(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """Return the positions, including duplicates, of the raw `messages` covered by an erasure in `erased`.

    A message is matched on its email field or, if that can't be parsed, on every email address in its body.
    """
    email = field("email")
    emails = F.when(
        email.isNull(),
        extract_pii_matches(decode_utf8_lossy(F.col("msg_value")), "email"),
    ).otherwise(F.array(email))
    message_emails = parse(messages, ["email"]).select(
        *POSITION_COLUMNS, "msg_ts", F.explode(emails).alias("email")
    )
    return message_emails.join(erased, is_erased("msg_ts"), "semi").select(
        *POSITION_COLUMNS
    )


def is_erased(time_column: str) -> Column:
    """Build the join condition that matches a row's `email` and `time_column` to the erasures covering it."""
    return (data_subject_key("email") == F.col("subject_email")) & (
        F.col(time_column) <= F.col("erase_until")
    )


def exclude_erased_profiles(profiles: DataFrame, erased: DataFrame) -> DataFrame:
    """Drop profiles sent at or before their subject's latest cutoff in `erased`. Expects one profile per email."""
    return profiles.join(erased, is_erased("msg_ts"), "anti")


def extract_subject_identifiers(messages: DataFrame) -> DataFrame:
    """Return distinct (`subject_email`, `identifier`) pairs: an account UUID or ID number, or null if missing."""
    deliveries = get_accepted_deliveries(
        messages, "email", uuid="login.uuid", id_name="id.name", id_value="id.value"
    )

    def build_identifier(*parts: str) -> Column:
        all_filled = F.forall(F.array(*parts), is_filled)
        return F.when(
            all_filled, F.concat(F.lit(_IDENTIFIER_PREFIX), F.to_json(F.array(*parts)))
        )

    pairs = deliveries.select(
        "email",
        F.explode(
            F.array(build_identifier("uuid"), build_identifier("id_name", "id_value"))
        ).alias("identifier"),
    )
    return (
        pairs.filter(is_filled("email"))
        .select(data_subject_key("email").alias("subject_email"), "identifier")
        .distinct()
    )


def build_identity_graph(subject_identifiers: DataFrame) -> DataFrame:
    """Build edges between subjects sharing an identifier, from materialized `extract_subject_identifiers` output.

    An identifier shared by more than two subjects becomes a hub node, so it needs one edge per
    subject instead of one per pair.
    """
    shared_identifiers = Lookup.of(
        subject_identifiers.dropna(subset="identifier")
        .groupBy("identifier")
        .agg(
            F.count("*").alias("subjects"),
            F.min("subject_email").alias("a"),
            F.max("subject_email").alias("b"),
        )
        .filter(F.col("subjects") > 1)
    )
    direct_edges = shared_identifiers.rows.filter(F.col("subjects") == 2).select(
        "a", "b", F.lit(LINK_LENGTH).alias("length")
    )
    hubs = shared_identifiers.view(
        lambda rows: rows.filter(F.col("subjects") > 2).select("identifier")
    )
    hub_edges = lookup_join(
        subject_identifiers, hubs, ["identifier"], ["subject_email"], "semi"
    ).select(
        F.col("subject_email").alias("a"),
        F.col("identifier").alias("b"),
        F.lit(LINK_LENGTH // 2).alias("length"),
    )
    return union_by_name(direct_edges, hub_edges)


def is_subject_node(node: Column) -> Column:
    """Check whether a node of the identity graph is a subject rather than a hub."""
    return ~node.startswith(_IDENTIFIER_PREFIX)
