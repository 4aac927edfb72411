"""Shared helpers for train/test splitting and model persistence."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.sources.warehouse import Warehouse

TEST_SPLIT_MODULUS = 5


def role(label: Column, unlabeled_role: str) -> Column:
    """Assign labeled rows to ``test`` (every fifth ``row_no``) or ``train``, and the rest to ``unlabeled_role``."""
    return (
        F.when(label.isNull(), unlabeled_role)
        .when(F.col("row_no") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )


def filter_by_role(df: DataFrame, role_name: str) -> DataFrame:
    """Return the rows with the given role."""
    return df.filter(F.col("role") == role_name)


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a model and publish the single-row table ``name`` with its test ``metrics`` and folder path."""
    folder = f"_models/{name}-{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{folder}")
    warehouse.publish(name, metrics.withColumn("model_folder", F.lit(folder)))


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved as ``name``."""
    return PipelineModel.load(
        f"{warehouse.root}/{warehouse.read(name).first().model_folder}"
    )
