"""Publish all warehouse tables under stable catalog names and reconcile them with storage."""

from dataclasses import replace
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from fleetloom.functions.times import DEFAULT_AS_OF
from fleetloom.plans.marts import Mart
from fleetloom.plans.refresh import MARTS, RefreshOptions
from fleetloom.plans.staging import SnapshotJob, StagingJob
from fleetloom.session import materialize
from fleetloom.sinks.footers import count_rows_in_folders
from fleetloom.sinks.ledger import FAILED
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.catalog import STAGING_JOBS

_JOBS = (*STAGING_JOBS, *MARTS)


def publish_warehouse_catalog(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    prefix: str = "",
) -> DataFrame:
    """Rebuild and publish every staging table and mart to the catalog, auditing each refresh.

    A new warehouse is refreshed three times: with the pulls before the ``as_of`` date, with all
    pulls, and finally as a full rebuild. A warehouse that already has marts gets only the rebuild,
    so readers never see a rollback to older data. After each refresh, ``row_count`` is queried
    through the catalog, and ``stored_rows`` is read from the footers of all of the table's files.

    The counts match unless earlier calls left stale copies, which a job never deletes. The ledger
    then reports their file count and size. Catalog names are ``prefix`` plus the table name, such
    as 'staging.devices'; a one-off warehouse gets its own prefix. Use ``open_warehouse`` to
    register them in a new session.
    """
    target = Warehouse(spark, warehouse)
    if target.is_one_off and not prefix:
        prefix = f"one_off_{target.root.path[-12:]}_"
    midnight = datetime.combine(as_of, time.min, UTC)
    base_options = RefreshOptions(midnight, publish=True, prefix=prefix)
    refreshes = [
        replace(base_options, pulled_before=midnight),
        base_options,
        replace(base_options, rebuild=True),
    ]
    if any(target.table(mart.table).exists() for mart in MARTS):
        refreshes = refreshes[-1:]

    audit_dfs = []
    for refresh_no, refresh in enumerate(refreshes, start=1):
        if (
            failed_jobs := refresh.run(landing, target)
            .filter(col("status_code") == FAILED)
            .collect()
        ):
            raise RuntimeError(
                "; ".join(f"{row.job_name}: {row.message}" for row in failed_jobs)
            )
        audit_df = _audit_tables(target, prefix).select(
            lit(refresh_no).alias("refresh_no"), "*"
        )
        audit_dfs.append(materialize(audit_df))
    return reduce(DataFrame.union, audit_dfs)


def _audit_tables(warehouse: Warehouse, prefix: str) -> DataFrame:
    stored_counts = count_rows_in_folders(
        warehouse.spark,
        {job.name: _list_write_folders(job, warehouse) for job in _JOBS},
    )
    audit_dfs = [
        _build_audit_rows(job, warehouse, prefix, stored_counts[job.name])
        for job in _JOBS
    ]
    by_table = reduce(DataFrame.union, audit_dfs).groupBy("job_name", "table_name")
    return by_table.agg(
        F.max("pulled_at").alias("pulled_at"),
        count_if("is_named").alias("row_count"),
        F.sum("stored_rows").alias("stored_rows"),
    )


def _list_write_folders(job: StagingJob | Mart, warehouse: Warehouse) -> list[str]:
    """List all write folders of the job's table, including stale copies."""
    location = warehouse.table(job.table).location
    return [(location / folder_name).path for folder_name in location.names("write-*")]


def _build_audit_rows(
    job: StagingJob | Mart, warehouse: Warehouse, prefix: str, stored_row_count: int
) -> DataFrame:
    """Return an audit row per row of the catalog table, plus one holding ``stored_row_count``."""
    spark = warehouse.spark
    table_name = prefix + job.table
    pulled_at_expr = (
        "pulled_at" if isinstance(job, SnapshotJob) else "timestamp(NULL) AS pulled_at"
    )
    return (
        spark.table(table_name)
        .selectExpr(pulled_at_expr, "true AS is_named", "0L AS stored_rows")
        .union(spark.sql(f"SELECT NULL, false, {stored_row_count}L"))
        .withColumns({"job_name": lit(job.name), "table_name": lit(table_name)})
    )
