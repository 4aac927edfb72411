"""Tables maintained incrementally from a stream of snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedloom.operators.joins import lookup_join
from feedloom.operators.latest import last_row_per_key
from feedloom.plans.history.timeline import SNAPSHOT_KEY, VENUE_KEY
from feedloom.plans.reports.counts import aggregate_at_indicator_grains, indicator_label
from feedloom.register import CONTACT_COLUMNS
from feedloom.sources.warehouse import Release, Warehouse
from feedloom.streaming.arrivals import REPLAY_BATCHES, Inbox, replay
from feedloom.streaming.batches import (
    append_and_compact,
    append_new_rows,
    run_available_batches,
    idempotent_batch_writer,
    merge_partitions,
)

DAILY_INDICATOR_TABLE = "indicadores_by_day"
CURRENT_TABLE = "current_venues"
MISSING_KEY_TABLE = "rows_without_venue"
LATEST_SNAPSHOTS_TABLE = "newest_snapshots"
DISTINCT_TABLE = "distinct_records"
LATE_TABLE = "late_rows"
LANDING_SPAN_TABLE = "snapshot_landings"
ROW_LANDING_TABLE = "row_landings"

LANDING_COLUMNS = ("row_id", *SNAPSHOT_KEY, "landed_at")
STATE_COLUMNS = (
    "row_id",
    "categoria",
    "provincia",
    "domicilio",
    *CONTACT_COLUMNS,
    "pantallas",
    "butacas",
)


def indicators_writer(snapshots: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that maintains ``indicadores_by_day``, the indicator counts per snapshot date.

    The running counts live in Spark's state store, which grows with the number of dates and groups, not rows.
    """
    keys = ["snapshot_date", "categoria", "provincia", "descripcion", "month"]
    counts = aggregate_at_indicator_grains(snapshots, within=["snapshot_date"])
    labelled = counts.withColumns(
        {"descripcion": indicator_label(), "month": F.trunc("snapshot_date", "month")}
    )

    def get_latest_counts(counts: DataFrame) -> DataFrame:
        # Running counts never decrease, so the maximum is the latest value.
        return counts.groupBy(*keys).agg(
            F.max("cant_registros").alias("cant_registros")
        )

    def upsert_counts(updated_counts: DataFrame, release: Release) -> None:
        merge_partitions(
            release, DAILY_INDICATOR_TABLE, updated_counts, ["month"], get_latest_counts
        )

    return idempotent_batch_writer(
        labelled, warehouse, DAILY_INDICATOR_TABLE, upsert_counts
    ).outputMode("update")


def current_venues_writer(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts each venue's latest state into ``current_venues``.

    Late-arriving older rows never overwrite newer state. Each batch appends its own latest states, and superseded
    states are removed only when the table has doubled since the last compaction. This bounds the average number
    of rewrites per row, however small the batches. Rows without a venue key are quarantined in
    ``rows_without_venue``. Read the result with :func:`current_venues`.
    """

    def upsert_venues(batch_df: DataFrame, release: Release) -> None:
        is_missing_key = F.col("cod_localidad").isNull() | F.col("nombre").isNull()
        snapshot_date = F.col("snapshot_date")
        seen_columns = snapshot_date.alias("first_seen"), snapshot_date.alias(
            "last_seen"
        )
        states = batch_df.filter(~is_missing_key).select(
            *VENUE_KEY, *STATE_COLUMNS, *seen_columns
        )
        append_and_compact(release, CURRENT_TABLE, states, _latest_states)
        release.append(MISSING_KEY_TABLE, batch_df.filter(is_missing_key))
        source_dates = _union_with_stored(
            release, LATEST_SNAPSHOTS_TABLE, batch_df.select(*SNAPSHOT_KEY)
        )
        release.replace(
            LATEST_SNAPSHOTS_TABLE,
            source_dates.groupBy("source").agg(
                F.max(snapshot_date).alias("snapshot_date")
            ),
        )

    return idempotent_batch_writer(snapshots, warehouse, CURRENT_TABLE, upsert_venues)


def current_venues(warehouse: Warehouse) -> DataFrame:
    """Read each venue's latest state, with a ``listed`` flag for whether it is in its source's latest snapshot.

    The flag is computed at read time. If it were stored, the first row of a new snapshot would rewrite every venue.
    """
    release = warehouse.current()
    states = _latest_states(release.read(CURRENT_TABLE))
    venues = lookup_join(
        states, release.read(LATEST_SNAPSHOTS_TABLE), ["source"], "inner", stored=True
    )
    return venues.withColumn(
        "listed", F.col("last_seen") == F.col("snapshot_date")
    ).drop("snapshot_date")


def distinct_records_writer(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that deduplicates each snapshot into ``distinct_records``, however late duplicates arrive."""

    def append_batch(batch_df: DataFrame, release: Release) -> None:
        append_new_rows(release, DISTINCT_TABLE, batch_df, ["snapshot_date"])

    return idempotent_batch_writer(
        snapshots.drop("row_id", "landed_at"), warehouse, DISTINCT_TABLE, append_batch
    )


def late_rows_writer(snapshots: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that maintains ``late_rows``: rows that landed after a row of a newer snapshot of their source.

    An in-order batch only appends its late rows. An out-of-order batch can make previously processed rows late,
    so the table is then recomputed from ``row_landings``, which stores the ``LANDING_COLUMNS`` of every row.
    """

    def update_late_rows(batch_df: DataFrame, release: Release) -> None:
        in_order = LANDING_SPAN_TABLE not in release or _all_landed_after(
            batch_df, release.read(LANDING_SPAN_TABLE)
        )
        batch_df = release.append(ROW_LANDING_TABLE, batch_df)
        batch_spans = batch_df.select(
            *SNAPSHOT_KEY, "landed_at", F.col("landed_at").alias("last_landed_at")
        )
        span_bounds = F.min("landed_at").alias("landed_at"), F.max(
            "last_landed_at"
        ).alias("last_landed_at")
        spans = (
            _union_with_stored(release, LANDING_SPAN_TABLE, batch_spans)
            .groupBy(*SNAPSHOT_KEY)
            .agg(*span_bounds)
        )
        spans = release.replace(LANDING_SPAN_TABLE, spans)
        if in_order:
            release.append(LATE_TABLE, _late_rows(batch_df, spans))
        else:
            release.replace(
                LATE_TABLE, _late_rows(release.read(ROW_LANDING_TABLE), spans)
            )

    return idempotent_batch_writer(
        snapshots.select(*LANDING_COLUMNS), warehouse, LATE_TABLE, update_late_rows
    )


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the snapshots through :func:`indicators_writer` and return the counts per snapshot date."""
    warehouse = Warehouse(spark, target)
    inbox = Inbox(warehouse, DAILY_INDICATOR_TABLE)
    columns = ["snapshot_date", "categoria", "provincia"]
    run_available_batches(
        indicators_writer(
            replay(inbox, data_dir, "venue_snapshots", batches, columns=columns),
            warehouse,
        )
    )
    return warehouse.read(DAILY_INDICATOR_TABLE).drop("month")


def stream_current_venues(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the snapshots through :func:`current_venues_writer` and return each venue's latest state."""
    warehouse = Warehouse(spark, target)
    run_available_batches(
        current_venues_writer(
            replay(
                Inbox(warehouse, CURRENT_TABLE), data_dir, "venue_snapshots", batches
            ),
            warehouse,
        )
    )
    return current_venues(warehouse)


def stream_deduplicate_records(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the snapshots through :func:`distinct_records_writer` and return the deduplicated records."""
    warehouse = Warehouse(spark, target)
    snapshots = replay(
        Inbox(warehouse, DISTINCT_TABLE), data_dir, "venue_snapshots", batches
    )
    run_available_batches(distinct_records_writer(snapshots, warehouse))
    return warehouse.read(DISTINCT_TABLE)


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the snapshots through :func:`late_rows_writer` and return late rows that require restating summaries."""
    warehouse = Warehouse(spark, target)
    inbox = Inbox(warehouse, LATE_TABLE)
    snapshots = replay(
        inbox,
        data_dir,
        "venue_snapshots",
        batches,
        columns=LANDING_COLUMNS,
        order=["landed_at", "row_id"],
    )
    run_available_batches(late_rows_writer(snapshots, warehouse))
    return warehouse.read(LATE_TABLE)


def _latest_states(states: DataFrame) -> DataFrame:
    merged = last_row_per_key(
        states,
        VENUE_KEY,
        ["last_seen", "row_id"],
        F.min("first_seen").alias("earliest"),
    )
    return merged.withColumn("first_seen", F.col("earliest")).drop("earliest")


def _all_landed_after(df: DataFrame, spans: DataFrame) -> bool:
    return df.filter(
        F.col("landed_at") < spans.agg(F.max("last_landed_at")).scalar()
    ).isEmpty()


def _late_rows(df: DataFrame, first_landings: DataFrame) -> DataFrame:
    """Return the rows that landed after a newer snapshot of the same source had started landing."""
    # Each source's array has at most one entry per day, and the input rows are never grouped or sorted.
    landings_by_source = first_landings.groupBy("source").agg(
        F.collect_list(F.struct("snapshot_date", "landed_at")).alias("firsts")
    )
    known_dates = F.filter(
        "firsts", lambda landing: landing["landed_at"] < F.col("landed_at")
    )["snapshot_date"]
    enriched_df = (
        lookup_join(df, landings_by_source, ["source"], "inner")
        .withColumn("newest_known", F.array_max(known_dates))
        .drop("firsts")
    )
    return enriched_df.withColumn(
        "days_behind", F.datediff("newest_known", "snapshot_date")
    ).filter("days_behind > 0")


def _union_with_stored(release: Release, table: str, df: DataFrame) -> DataFrame:
    return release.read(table).unionByName(df) if table in release else df
