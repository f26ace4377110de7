"""Publish warehouse tables to the Spark catalog or a JDBC database for analysts and dashboards."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from fleetloom.sinks.views import register_view, move_names
from fleetloom.sinks.warehouse import Warehouse


def publish_to_catalog(
    warehouse: Warehouse, table_name: str, view_name: str | None = None
) -> None:
    """Register a table as a persistent view in the Spark catalog, named 'layer.table' by default.

    Later writes to the table by any job are visible through this view and all views that depend
    on it.
    """
    register_view(warehouse.table(table_name), view_name or table_name)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root`` and register its published views in this session's catalog.

    Required for sessions that do not share a metastore with the writer.
    """
    warehouse = Warehouse(spark, root)
    for table_name in warehouse.table_names():
        move_names(warehouse.table(table_name))
    return warehouse


def publish_to_database(
    warehouse: Warehouse,
    table_name: str,
    url: str,
    target_table: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> None:
    """Overwrite a database table over JDBC, with at most ``connections`` concurrent writers.

    The table is truncated rather than dropped, preserving its grants, indexes and dependent views.
    The write is not atomic: readers see partial data until it completes.
    """
    options = {
        "truncate": "true",
        "numPartitions": str(connections),
        "batchsize": "10000",
    }
    writer = warehouse.table(table_name).read().write
    writer.jdbc(
        url, target_table or table_name, "overwrite", {**options, **(properties or {})}
    )
