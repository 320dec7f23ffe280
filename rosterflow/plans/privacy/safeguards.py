"""Profile pseudonymization, k-anonymity and detection of exposed credentials."""

import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.text import email_domain, is_filled
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.profiles import (
    get_accepted_messages,
    get_latest_profiles,
    field,
    parse,
)
from rosterflow.schemas import POSITION_COLUMNS, SEND_ORDER
from rosterflow.session import materialize, resolve_output_dir
from rosterflow.sinks.tables import publish
from rosterflow.sources.tables import read_messages, read_table

log = logging.getLogger(__name__)

# When listing its configuration, Spark redacts the value of any key that contains "secret".
SALT_CONFIG_KEY = "spark.rosterflow.pseudonym.secret"
DEMO_SALT = "demo-salt"

# Personal attributes in the pseudonymized table, ordered from most to least widely known.
QUASI_IDENTIFIERS = ("gender", "nat", "age", "email_domain")

# Grouping columns for each generalization stage of the release, from finest to coarsest.
RELEASE_STAGES = (
    ("gender", "age_band", "country", "state", "city"),
    ("gender", "age_band", "country", "state"),
    ("gender", "age_band", "country"),
    ("country",),
)


def pseudonymize_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write profiles for analytics, replacing the email with a salted hash and dropping other direct identifiers.

    The salt is read from the session config `spark.rosterflow.pseudonym.secret`.
    """
    salt = spark.conf.get(SALT_CONFIG_KEY, DEMO_SALT)
    if salt == DEMO_SALT:
        log.warning(
            "%s isn't set; anyone can recompute pseudonyms made with the demonstration salt",
            SALT_CONFIG_KEY,
        )
    pseudonymized = get_accepted_messages(
        read_messages(spark, data_dir), "email", "gender", "nat", "age"
    ).select(
        *POSITION_COLUMNS,
        F.sha2(F.concat("email", F.lit(salt)), 256).alias("email_hash"),
        _safe_email_domain(),
        "gender",
        "nat",
        "age",
    )
    return publish(
        pseudonymized,
        f"{resolve_output_dir(spark, out_dir, 'pseudonymize_profiles')}/pseudonymous_profiles",
    )


def reidentification_risk(
    spark: SparkSession, data_dir: str, min_users: int = 5
) -> DataFrame:
    """Measure the re-identification risk of current users as successive quasi-identifiers become known.

    `users_at_risk` counts users in groups smaller than `min_users`, and `guess_rate` is the
    probability of identifying a user by a random guess within their group.
    """
    users = get_latest_profiles(
        read_messages(spark, data_dir), "gender", "nat", "age"
    ).select("*", _safe_email_domain())
    known_column_count = len(QUASI_IDENTIFIERS) - F.bit_count(F.grouping_id())
    groups = users.rollup(*QUASI_IDENTIFIERS).agg(
        known_column_count.alias("known"), F.count("*").alias("size")
    )
    group_size = F.col("size")
    known_columns = F.array_join(
        F.slice(F.lit(list(QUASI_IDENTIFIERS)), 1, F.col("known")), ","
    )
    return (
        groups.filter(F.col("known") > 0)
        .groupBy(known_columns.alias("known_columns"))
        .agg(
            F.sum(group_size).alias("users"),
            F.count_if(group_size == 1).alias("unique_users"),
            total(F.when(group_size < min_users, group_size)).alias("users_at_risk"),
            (F.count("*") / F.sum(group_size)).alias("guess_rate"),
        )
    )


def anonymous_release(
    spark: SparkSession, data_dir: str, min_users: int = 5
) -> DataFrame:
    """Count users in groups of at least `min_users`, generalizing smaller groups in stages and suppressing the rest."""
    age = F.col("age")
    remaining = read_table(spark, data_dir, "stored_profiles").withColumns(
        {"age_band": F.when(age >= 0, age - age % 10), "users": F.lit(1)}
    )
    released = []
    for stage, columns in enumerate(RELEASE_STAGES, start=1):
        groups = remaining.groupBy(*columns).agg(F.sum("users").alias("users"))
        released.append(
            groups.filter(F.col("users") >= min_users).select(
                F.lit(stage).alias("stage"), "*"
            )
        )
        remaining = groups.filter(F.col("users") < min_users)
    return union_by_name(*released)


def credential_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with plaintext passwords in the topic, and count the other accounts sharing their latest one."""
    uuid = field("login.uuid")
    password = field("login.password")
    # Passwords are only compared for equality. A random per-run salt makes the digests useless if they leak.
    digest = F.unhex(F.sha2(F.concat(F.lit(secrets.token_hex(16)), password), 256))
    exposures = (
        parse(read_messages(spark, data_dir), ["email", "login.uuid", "login.password"])
        .filter(is_filled(uuid) & is_filled(password))
        .select(
            *SEND_ORDER,
            field("email"),
            uuid.alias("account_uuid"),
            digest.alias("digest"),
        )
        .distinct()
    )
    per_password = exposures.groupBy("account_uuid", "digest").agg(
        F.count("*").alias("messages"),
        F.min("msg_ts").alias("first_exposed"),
        F.max(F.struct(*SEND_ORDER, "email")).alias("latest"),
    )
    accounts = materialize(
        per_password.groupBy("account_uuid").agg(
            F.max("latest")["email"].alias("email"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("passwords"),
            F.min("first_exposed").alias("first_exposed"),
            F.max("latest")["msg_ts"].alias("last_exposed"),
            F.max_by("digest", "latest").alias("digest"),
        )
    )
    shared_digests = (
        accounts.groupBy("digest")
        .agg((F.count("*") - 1).alias("shared_with"))
        .filter(F.col("shared_with") > 0)
    )
    report = lookup_join(
        accounts, Lookup.of(shared_digests), ["digest"], ["account_uuid"], "left"
    )
    return report.drop("digest").fillna(0, "shared_with")


def _safe_email_domain() -> Column:
    """Return the email domain, or null if there is no '@', to avoid exposing the full address."""
    return F.when(F.col("email").contains("@"), email_domain("email")).alias(
        "email_domain"
    )
