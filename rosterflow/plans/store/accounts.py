"""Identity checks on the email key: emails shared by multiple users, and users with multiple emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import ascii_lower, is_filled
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.keyed import greatest_per_key
from rosterflow.operators.profiles import get_accepted_deliveries
from rosterflow.operators.sequences import order_by_send_time, with_previous
from rosterflow.operators.similarity import find_similar_names
from rosterflow.schemas import POSITION_COLUMNS, SEND_ORDER
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages, read_table

_ISO_DATE_LENGTH = len("YYYY-MM-DD")


def email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple accounts, and count how often one account overwrote another's stored row.

    Collisions are rare, so they are found by aggregation first and only the affected messages are sorted.
    """
    deliveries = get_accepted_deliveries(
        read_messages(spark, data_dir), "email", uuid="login.uuid"
    )
    deliveries = materialize(deliveries.filter(is_filled("uuid")))
    account_counts = deliveries.groupBy("email").agg(
        F.count_distinct("uuid").alias("accounts")
    )
    shared_emails = Lookup.of(
        account_counts.filter(F.col("accounts") > 1).select("email")
    )
    messages = lookup_join(
        deliveries, shared_emails, ["email"], POSITION_COLUMNS, "semi"
    ).distinct()
    sort_key = F.struct(*SEND_ORDER)
    accounts = (
        with_previous(messages, order_by_send_time("email"), ["uuid"])
        .groupBy("email", "uuid")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("previous.uuid") != F.col("uuid")).alias("takeovers"),
            F.min(sort_key).alias("first_sent"),
            F.max(sort_key).alias("last_sent"),
        )
    )
    return accounts.groupBy("email").agg(
        F.count("*").alias("accounts"),
        F.sum("messages").alias("messages"),
        F.sum("takeovers").alias("takeovers"),
        F.min_by("uuid", "first_sent").alias("first_uuid"),
        F.max_by("uuid", "last_sent").alias("last_uuid"),
    )


def superseded_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails whose most recent account has since switched to another address, leaving the stored row stale."""
    deliveries = get_accepted_deliveries(
        read_messages(spark, data_dir), "email", account_uuid="login.uuid"
    )
    latest_per_pair = materialize(
        greatest_per_key(deliveries, ["email", "account_uuid"], SEND_ORDER)
    )
    latest_per_email = greatest_per_key(latest_per_pair, ["email"], SEND_ORDER).filter(
        is_filled("account_uuid")
    )
    latest_per_account = greatest_per_key(
        latest_per_pair.filter(is_filled("account_uuid")), ["account_uuid"], SEND_ORDER
    ).select(
        "account_uuid",
        F.col("email").alias("current_email"),
        F.col("msg_ts").alias("current_seen_at"),
    )
    return (
        lookup_join(
            latest_per_email,
            Lookup.of(latest_per_account),
            ["account_uuid"],
            ["email"],
            costly=True,
        )
        .filter(F.col("email") != F.col("current_email"))
        .select(
            "email",
            "account_uuid",
            "current_email",
            F.col("msg_ts").alias("last_used_at"),
            "current_seen_at",
        )
    )


def near_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored profiles with the same country and birth date, and a name edit distance of at most 2."""
    return near_duplicates(read_table(spark, data_dir, "stored_profiles"))


def near_duplicates(stored: DataFrame) -> DataFrame:
    """Return the exact set of near-duplicate pairs. Names are deduplicated, compared, then joined back to emails."""
    blocking_keys = ["country", "birth_day"]
    comparable = stored.dropna(subset=["full_name", "country"]).filter(
        F.length("birthdate") >= _ISO_DATE_LENGTH
    )
    profiles = Lookup.of(
        comparable.select(
            "country",
            F.substring("birthdate", 1, _ISO_DATE_LENGTH).alias("birth_day"),
            ascii_lower("full_name").alias("name"),
            "email",
        )
    )
    name_counts = profiles.rows.groupBy(*blocking_keys, "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *blocking_keys, "name as name_a", "name as name_b", "0 as name_distance"
    )
    pairs = union_by_name(exact_matches, find_similar_names(name_counts, blocking_keys))

    def with_emails(name_pairs: DataFrame, side: str, salt_column: str) -> DataFrame:
        email_lookup = profiles.view(
            lambda df: df.toDF(*blocking_keys, f"name_{side}", f"email_{side}")
        )
        return lookup_join(
            name_pairs,
            email_lookup,
            [*blocking_keys, f"name_{side}"],
            [salt_column],
            costly=True,
        )

    pairs = with_emails(
        with_emails(pairs, "a", salt_column="name_b"), "b", salt_column="email_a"
    )
    return pairs.filter("name_distance > 0 or email_a < email_b").select(
        F.least("email_a", "email_b").alias("email_a"),
        F.greatest("email_a", "email_b").alias("email_b"),
        "name_distance",
    )
