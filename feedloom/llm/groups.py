"""Cluster near duplicates by connected components and select a representative for each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.joins import lookup_join
from feedloom.scratch import materialize_as_table


def with_cluster_representatives(
    duplicate_groups: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` value in each group's connected component.

    ``duplicate_groups`` has one row per ``node``, a group of exact duplicates. ``edges`` links nodes ``a`` and ``b``.
    """
    components = materialize_as_table(
        connected_components(edges).join(
            duplicate_groups.select("node", "first"), "node"
        )
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = lookup_join(
        components.select("node", "component"), representatives, ["component"], "inner"
    ).drop("component")
    return duplicate_groups.join(assignments, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
