"""Register warehouse tables in the Spark catalog so external tools can query them by name."""

from __future__ import annotations

from collections.abc import Iterable

from feedloom.errors import FeedloomError
from feedloom.operators.columns import quoted
from feedloom.sources.warehouse import Warehouse


def catalog_name(namespace: str, table: str) -> str:
    """Return the quoted, namespace-qualified catalog name of a table."""
    return f"{quoted(namespace)}.{quoted(table)}"


def register_external_tables(
    warehouse: Warehouse, namespace: str, tables: Iterable[str]
) -> None:
    """Register the current versions of the warehouse's ``tables`` as external Parquet tables.

    Each location contains exactly the table's rows, so it can also be read as plain Parquet; a table fragmented
    by appends is compacted first. No file is modified or deleted, and an interrupted call can be completed by
    rerunning it. The catalog is updated one table at a time, each in a single step.
    """
    spark = warehouse.spark
    locations = {table: warehouse.plain_folder(table) for table in tables}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {_literal(warehouse.root)}"
    )
    existing_tables = [
        table
        for table in locations
        if spark.catalog.tableExists(catalog_name(namespace, table))
    ]
    for name in (catalog_name(namespace, table) for table in existing_tables):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FeedloomError(f"{name} exists and is not an external table")

    for table, location in locations.items():
        name = catalog_name(namespace, table)
        df = warehouse.read(table)
        if table in existing_tables and spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(location)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(
                f"CREATE TABLE {name} ({df.schema.toDDL()}) USING parquet LOCATION {_literal(location)}"
            )
        spark.catalog.refreshTable(name)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
