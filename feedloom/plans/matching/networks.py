"""Detection of venues that are likely run by the same organization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.contacts import mail_key, phone_key
from feedloom.operators.components import connected_components
from feedloom.operators.joins import lookup_join
from feedloom.operators.summaries import group_by_non_null_keys
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table


def contact_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group venues into connected components linked by shared phone numbers and email addresses.

    Every venue gets its network's minimum id, size and town count. An isolated venue forms a singleton network.
    """
    venues = read_table(spark, data_dir, "stored_venues")
    nodes = venues.select(F.col("id").alias("node"), "cod_localidad")
    members = materialize(
        nodes.join(connected_components(_build_contact_edges(venues)), "node", "left")
    )
    town_counts = group_by_non_null_keys(members, ["component"]).agg(
        F.count_distinct("cod_localidad").alias("n_towns")
    )
    return lookup_join(members, town_counts, ["component"]).select(
        F.col("node").alias("id"),
        F.coalesce("component", "node").alias("network_id"),
        F.coalesce("size", F.lit(1)).alias("network_size"),
        F.coalesce("n_towns", F.col("cod_localidad").isNotNull().cast("bigint")).alias(
            "n_towns"
        ),
    )


def _build_contact_edges(venues: DataFrame) -> DataFrame:
    """Link venues that share a contact to the lowest id among them, connecting the group with one edge each."""
    # Phone and email keys cannot collide: only email keys contain "@".
    contact_keys = F.explode(
        F.array(phone_key(F.col("telefono")), mail_key(F.col("mail")))
    )
    venue_contacts = venues.select(
        F.col("id").alias("a"), contact_keys.alias("contact")
    ).dropna()
    shared_contacts = (
        venue_contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    return lookup_join(
        venue_contacts, shared_contacts.drop("n"), ["contact"], "inner"
    ).filter(F.col("a") != F.col("b"))
