"""Tables maintained incrementally from a stream of download responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom.operators.joins import lookup_join
from feedloom.operators.latest import last_row_per_key
from feedloom.operators.summaries import (
    sum_columns,
    group_by_non_null_keys,
    sum_or_zero,
)
from feedloom.plans.feed_files import explode_file_records, is_loadable, validate_bodies
from feedloom.plans.feeds import cast_capacity_columns
from feedloom.plans.reports.cinemas import CINEMA_MEASURES, cinema_measures
from feedloom.register import CINEMA_SOURCE, CINEMA_TABLE
from feedloom.scratch import materialize
from feedloom.sources.tables import read_table
from feedloom.sources.transport import RESPONSE_ORDER, is_success
from feedloom.sources.warehouse import Release, Warehouse
from feedloom.streaming.arrivals import REPLAY_BATCHES, Inbox, replay
from feedloom.streaming.batches import (
    append_and_compact,
    append_new_rows,
    run_available_batches,
    idempotent_batch_writer,
    merge_partitions,
)

URL_MEASURES_TABLE = "cinema_figures_by_url"
TOTALS_TABLE = "cinema_totals"
HEALTH_TABLE = "fetch_health"
COUNTED_TABLE = "counted_responses"


def cinema_summary_writer(
    responses: DataFrame, manifest: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that maintains ``cines`` from the latest loadable download of each cinema URL.

    ``cinema_figures_by_url`` stores each URL's contribution, so earlier response bodies are never reread. Each
    batch retracts the previous measures of only its own URLs from ``cinema_totals`` and adds their new measures.
    """
    cinema_urls = materialize(
        manifest.filter(F.col("source") == CINEMA_SOURCE)
        .select("url", "source")
        .distinct()
    )

    def get_latest_per_url(measures: DataFrame) -> DataFrame:
        return last_row_per_key(measures, ["url"], RESPONSE_ORDER)

    def update_summary(batch_df: DataFrame, release: Release) -> None:
        downloads = lookup_join(
            batch_df, cinema_urls, ["url"], "inner", stored=True
        ).dropDuplicates(["url", "response_id"])
        incoming = materialize(
            get_latest_per_url(_aggregate_province_measures(downloads))
        )
        existing = (
            release.read(URL_MEASURES_TABLE)
            if URL_MEASURES_TABLE in release
            else incoming.limit(0)
        )
        previous = materialize(
            get_latest_per_url(
                lookup_join(
                    existing, incoming.select("url"), ["url"], "left_semi", stored=True
                )
            )
        )
        append_and_compact(release, URL_MEASURES_TABLE, incoming, get_latest_per_url)
        _update_cinema_totals(
            release,
            withdrawn=previous,
            added=get_latest_per_url(previous.unionByName(incoming)),
        )

    return idempotent_batch_writer(
        responses.filter(is_success()), warehouse, CINEMA_TABLE, update_summary
    )


def fetch_health_writer(
    responses: DataFrame, warehouse: Warehouse, days: int = 7
) -> DataStreamWriter:
    """Build a writer that maintains ``fetch_health``: response, failure and byte counts per host and window.

    The sliding windows are ``days`` days long and start every midnight. Responses are deduplicated against
    ``counted_responses``, so each is counted once no matter how late a duplicate arrives.
    """
    attempts = responses.filter(F.col("url").contains("://")).select(
        "response_id",
        "fetched_at",
        F.regexp_extract("url", "://([^/]*)", 1).alias("host"),
        F.when(is_success(), F.octet_length("body")).alias("n_bytes"),
        _month_of("fetched_at"),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("host", "window_start", "month").agg(
            *sum_columns("n_responses", "n_failed", "n_bytes")
        )

    def update_health(batch_df: DataFrame, release: Release) -> None:
        new_responses = append_new_rows(release, COUNTED_TABLE, batch_df, ["month"])
        window_start = F.window("fetched_at", f"{days} days", "1 day")["start"]
        counts = new_responses.groupBy("host", window_start.alias("window_start")).agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("n_bytes").isNull()).alias("n_failed"),
            sum_or_zero("n_bytes").alias("n_bytes"),
        )
        merge_partitions(
            release,
            HEALTH_TABLE,
            counts.select("*", _month_of("window_start")),
            ["month"],
            sum_counts,
        )

    return idempotent_batch_writer(attempts, warehouse, HEALTH_TABLE, update_health)


def stream_cinema_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the download log through :func:`cinema_summary_writer` and return the cinema summary by province."""
    warehouse = Warehouse(spark, target)
    responses = replay(
        Inbox(warehouse, CINEMA_TABLE), data_dir, "feed_responses", batches
    )
    run_available_batches(
        cinema_summary_writer(
            responses, read_table(spark, data_dir, "feed_manifest"), warehouse
        )
    )
    return warehouse.read(CINEMA_TABLE)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the download log through :func:`fetch_health_writer` and return 7-day sliding window metrics per host."""
    warehouse = Warehouse(spark, target)
    run_available_batches(
        fetch_health_writer(
            replay(Inbox(warehouse, HEALTH_TABLE), data_dir, "feed_responses", batches),
            warehouse,
        )
    )
    return warehouse.read(HEALTH_TABLE).drop("month")


def _aggregate_province_measures(downloads: DataFrame) -> DataFrame:
    """Aggregate each loadable download, even one without records, to one row with a ``provinces`` array of measures."""
    download_key = ["url", *RESPONSE_ORDER]
    cinemas = cast_capacity_columns(
        explode_file_records(
            validate_bodies(downloads).filter(is_loadable()),
            *download_key,
            keep_empty=True,
        )
    )
    provinces = cinemas.groupBy(*download_key, "provincia").agg(*cinema_measures())
    return provinces.groupBy(*download_key).agg(
        F.collect_list(F.struct("provincia", *CINEMA_MEASURES)).alias("provinces")
    )


def _update_cinema_totals(
    release: Release, withdrawn: DataFrame, added: DataFrame
) -> None:
    """Apply the ``withdrawn`` and ``added`` measures to the running totals and rebuild the summary.

    The totals also count contributing URLs, so a province can be dropped, or its flag count reset to null,
    once no URL contributes to it.
    """
    flag_count = F.col("cant_espacios_incaa")
    measure_exprs = {name: F.coalesce(name, F.lit(0)) for name in CINEMA_MEASURES}
    measure_exprs |= {
        "n_urls": F.lit(1),
        "n_urls_with_flags": flag_count.isNotNull().cast("int"),
    }

    def to_deltas(measures: DataFrame, sign: int) -> DataFrame:
        provinces = measures.select(F.inline("provinces"))
        return provinces.select(
            "provincia",
            *((sign * expr).alias(name) for name, expr in measure_exprs.items()),
        )

    contributions = to_deltas(added, 1).unionByName(to_deltas(withdrawn, -1))
    if TOTALS_TABLE in release:
        contributions = contributions.unionByName(release.read(TOTALS_TABLE))
    totals = release.replace(
        TOTALS_TABLE,
        group_by_non_null_keys(contributions, ["provincia"])
        .agg(*sum_columns(*measure_exprs))
        .filter("n_urls > 0"),
    )
    summary = totals.withColumn(
        "cant_espacios_incaa", F.when(F.col("n_urls_with_flags") > 0, flag_count)
    )
    release.replace(CINEMA_TABLE, summary.select("provincia", *CINEMA_MEASURES))


def _month_of(timestamp_column: str) -> Column:
    return F.trunc(F.to_date(timestamp_column), "month").alias("month")
