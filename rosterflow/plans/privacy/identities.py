"""Identity resolution: link emails to the same person through shared accounts or identity numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.graph import connected_components, nearest_sources
from rosterflow.operators.joins import Lookup, lookup_join
from rosterflow.operators.subjects import (
    LINK_LENGTH,
    erasures,
    extract_subject_identifiers,
    build_identity_graph,
    is_subject_node,
)
from rosterflow.session import materialize
from rosterflow.sources.tables import read_messages, read_table


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject with the subject count and minimum email of its connected component in the identity graph."""
    identifiers = materialize(
        extract_subject_identifiers(read_messages(spark, data_dir))
    )
    members = connected_components(build_identity_graph(identifiers)).filter(
        is_subject_node(F.col("node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_email"), F.count("*").alias("group_size")
    )
    linked = lookup_join(
        members, Lookup.of(groups), ["component"], ["node"]
    ).withColumnRenamed("node", "subject_email")
    subjects = identifiers.select("subject_email").distinct()
    return subjects.join(linked, "subject_email", "left").select(
        "subject_email",
        F.coalesce("group_email", "subject_email").alias("group_email"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def erasure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject reachable from an erasure requester, with the nearest requester and the hop count."""
    edges = build_identity_graph(
        materialize(extract_subject_identifiers(read_messages(spark, data_dir)))
    )
    requesters = erasures(read_table(spark, data_dir, "subject_requests")).select(
        F.col("subject_email").alias("node")
    )
    reachable = nearest_sources(edges, requesters).filter(
        is_subject_node(F.col("node"))
    )
    return reachable.select(
        F.col("node").alias("subject_email"),
        (F.col("distance") / LINK_LENGTH).cast("int").alias("hops"),
        F.col("source").alias("requester_email"),
    )
