"""Assign each venue a stable identifier across name and address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.summaries import group_by_non_null_keys, aggregate_grouping_sets
from feedloom.plans.history.timeline import (
    VENUE_KEY,
    is_added,
    is_removed_next,
    join_snapshot_calendar,
    snapshot_calendar,
)
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table

IDENTITY_KEY = (*VENUE_KEY, "domicilio")


def venue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track venues across any number of name and address changes.

    An identity is a name and address within a town. An identity removed in a snapshot is linked to one added
    in the same snapshot if they are the town's only removal and only addition with that name, or with that address.
    Linked identities share a ``lineage_id``, the minimum ``row_id`` in their connected component.
    """
    snapshots_df = read_table(spark, data_dir, "venue_snapshots")
    listings_df = group_by_non_null_keys(
        snapshots_df, [*IDENTITY_KEY, "snapshot_date"]
    ).agg(F.min("row_id").alias("row_id"))
    identities_df = materialize(
        join_snapshot_calendar(
            listings_df, IDENTITY_KEY, snapshot_calendar(snapshots_df)
        )
        .groupBy(*IDENTITY_KEY)
        .agg(
            F.min("row_id").alias("node"),
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.collect_list(F.when(is_added(), F.col("snapshot_date"))).alias("entered"),
            F.collect_list(F.when(is_removed_next(), F.col("next_date"))).alias("left"),
        )
    )
    return identities_df.join(
        connected_components(_find_successor_edges(identities_df)), "node", "left"
    ).select(
        *IDENTITY_KEY,
        F.coalesce("component", "node").alias("lineage_id"),
        F.coalesce("size", F.lit(1)).alias("n_identities"),
        "first_seen",
        "last_seen",
    )


def _find_successor_edges(identities_df: DataFrame) -> DataFrame:
    """Return edges from a removed identity ``a`` to an added identity ``b`` where the match is unambiguous."""
    removed_df = identities_df.select(
        *IDENTITY_KEY, F.explode("left").alias("day"), F.col("node").alias("a")
    )
    added_df = identities_df.select(
        *IDENTITY_KEY, F.explode("entered").alias("day"), F.col("node").alias("b")
    )
    events_df = removed_df.unionByName(added_df, allowMissingColumns=True)
    grains = {
        match_col: ["source", "cod_localidad", "day", match_col]
        for match_col in ("nombre", "domicilio")
    }
    is_unambiguous = ((F.count("a") == 1) & (F.count("b") == 1)).alias("unambiguous")
    return aggregate_grouping_sets(
        events_df, grains, F.min("a").alias("a"), F.min("b").alias("b"), is_unambiguous
    ).filter("unambiguous")
