"""Town segmentation by venue mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.feeds import read_common_rows
from feedloom.plans.reports.places import town_counts
from feedloom.register import SOURCES
from feedloom.scratch import materialize


def town_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 4,
    least_venues: int = 5,
    restarts: int = 3,
) -> DataFrame:
    """Cluster towns with at least ``least_venues`` venues by their shares of museums, cinemas and libraries.

    K-means is fitted ``restarts`` times on the distinct feature vectors, weighted by town count, and the model
    with the lowest training cost is used.
    """
    n_venues = sum(F.col(f"n_{source}") for source in SOURCES)
    shares = {
        f"share_{source}": F.col(f"n_{source}") / F.col("n_venues")
        for source in SOURCES
    }
    counts = town_counts(read_common_rows(spark, data_dir)).withColumn(
        "n_venues", n_venues
    )
    # K-means only accepts arrays whose elements are non-nullable in the schema.
    features = F.array(*(F.coalesce(name, F.lit(0.0)) for name in shares))
    towns = (
        counts.filter(F.col("n_venues") >= least_venues)
        .withColumns(shares)
        .withColumn("features", features)
    )
    towns = materialize(towns.select("cod_localidad", "n_venues", *shares, "features"))
    weighted_features = materialize(
        towns.groupBy("features").count().sortWithinPartitions("features")
    )
    if weighted_features.isEmpty():
        return towns.withColumn("segment", F.lit(0)).drop("features")

    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", maxIter=100, tol=1e-4
    )
    models = (kmeans.setSeed(seed).fit(weighted_features) for seed in range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(towns).drop("features")
