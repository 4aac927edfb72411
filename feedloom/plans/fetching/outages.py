"""Detect outages: periods of consecutive failed requests to a URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.ordered import PartitionedSequences
from feedloom.sources.tables import read_table
from feedloom.sources.transport import RESPONSE_ORDER, is_success


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failures per URL, with the downtime until the next successful request."""
    attempts_df = (
        read_table(spark, data_dir, "feed_responses")
        .select(
            "url",
            *RESPONSE_ORDER,
            is_success().alias("ok"),
            F.col("http_status").isNull().alias("timed_out"),
        )
        .distinct()
    )
    ok = F.col("ok")
    # Group by the previous success, which is shared by an outage's failures and the success that ends it.
    sequences = PartitionedSequences.of(
        attempts_df, ["url"], RESPONSE_ORDER
    ).with_last_before("after", F.when(ok, F.col("response_id")))
    runs_df = sequences.rows.groupBy("url", "after").agg(
        F.min(F.struct(*RESPONSE_ORDER)).alias("first"),
        F.count_if(~ok).alias("n_failures"),
        F.count_if("timed_out").alias("n_timeouts"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("recovered_at"),
    )
    return runs_df.filter(F.col("n_failures") > 0).select(
        F.col("first.response_id").alias("first_response_id"),
        "url",
        F.col("first.fetched_at").alias("started_at"),
        "n_failures",
        "n_timeouts",
        "recovered_at",
        F.expr("(recovered_at - first.fetched_at) DIV INTERVAL '1' SECOND").alias(
            "seconds_down"
        ),
    )
