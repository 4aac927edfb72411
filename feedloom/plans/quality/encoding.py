"""Detection and repair of double-encoded text (mojibake) from provider exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import undo_double_encoding
from feedloom.register import CODE_COLUMNS, VENUE_COLUMNS
from feedloom.sources.tables import read_table


def encoding_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List double-encoded stored values, which form spurious groups in aggregations, with their repaired values."""
    text_cols = [name for name in VENUE_COLUMNS if name not in CODE_COLUMNS]
    unpivoted = read_table(spark, data_dir, "stored_venues").unpivot(
        "id", text_cols, "column_name", "found_value"
    )
    repaired = unpivoted.withColumn(
        "repaired_value", undo_double_encoding(F.col("found_value"))
    )
    return repaired.filter(F.col("repaired_value").isNotNull())
