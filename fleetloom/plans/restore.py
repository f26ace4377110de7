"""Point-in-time restore of lost or corrupted staging tables from snapshots."""

from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fleetloom.functions.times import epoch_second, to_utc
from fleetloom.history.snapshots import ARCHIVE_SOURCE, backfill_device_snapshots
from fleetloom.plans.staging import SnapshotJob
from fleetloom.session import run_concurrently
from fleetloom.sinks.ledger import Ledger
from fleetloom.sinks.retention import vacuum_stale_copies
from fleetloom.sinks.snapshots import Source
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import filter_by_pulls, collect_pull_times
from fleetloom.staging.catalog import SNAPSHOT_JOBS
from fleetloom.staging.devices import DEVICES

DEFAULT_RESTORE_TIME = datetime(2025, 6, 27, 12, tzinfo=UTC)

# Record ID column for each dataset that does not use ``id``.
_RECORD_ID_COLUMNS = {
    "account": "uid",
    "sites": "uid",
    "devices": "uid",
    "alerts": "alert_uid",
}
_RESTORE_STEP = "restore_table"


class _RestorePoint(NamedTuple):
    pulled_at: int
    rows: DataFrame
    progress: dict


def restore_staging_tables(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    restore_time: datetime = DEFAULT_RESTORE_TIME,
    jobs: Collection[str] = (),
    snapshot_first: bool = True,
) -> DataFrame:
    """Restore staging tables as of ``restore_time`` and return the row count for each record.

    Each of ``jobs`` (by default, every snapshot job) is restored from its latest snapshot pulled at
    or before that time. Backfilled device snapshots are also eligible, but a snapshot of the landed
    pages takes precedence on a tie. A job without a snapshot keeps its table and contributes no
    rows, which is noted in the ledger. The next refresh advances a restored table to the latest
    pull again.

    With ``snapshot_first``, missing snapshots are first created for landed pulls. The restore
    itself reads only snapshots, so without that option the landing folder is not needed.
    """
    target = Warehouse(spark, warehouse)
    selected_jobs = _select_jobs(jobs)
    with target.run() as ledger:
        if snapshot_first:
            snapshot_tasks = [
                partial(job.snapshot, landing, target, ledger) for job in selected_jobs
            ]
            if DEVICES in selected_jobs:
                snapshot_tasks.append(
                    partial(backfill_device_snapshots, spark, landing, target.root.path)
                )
            run_concurrently(spark, *snapshot_tasks)
        restore_tasks = [
            partial(_restore_table, job, target, ledger, to_utc(restore_time))
            for job in selected_jobs
        ]
        restored_jobs = [
            job
            for job, was_restored in zip(
                selected_jobs, run_concurrently(spark, *restore_tasks)
            )
            if was_restored
        ]
    empty_df = spark.read.schema(
        "job_name string, record_id string, pulled_at timestamp"
    ).parquet()
    records_df = reduce(
        DataFrame.union,
        [_read_record_ids(job, target) for job in restored_jobs],
        empty_df,
    )
    return records_df.groupBy(*records_df.columns).agg(count("*").alias("row_count"))


def _select_jobs(names: Collection[str]) -> list[SnapshotJob]:
    jobs_by_name = {job.name: job for job in SNAPSHOT_JOBS}
    if unknown := sorted(set(names) - jobs_by_name.keys()):
        raise ValueError(
            f"Cannot restore {', '.join(unknown)}; choose from {', '.join(jobs_by_name)}"
        )
    return [job for name, job in jobs_by_name.items() if name in names or not names]


def _restore_table(
    job: SnapshotJob, warehouse: Warehouse, ledger: Ledger, time: datetime
) -> bool:
    """Restore the job's table as of ``time`` and return whether a snapshot was found.

    The existing table is never read.
    """
    table = warehouse.table(job.table)
    with ledger.step(job.name, _RESTORE_STEP) as step:
        schema_df = job.layout(warehouse.spark)
        sources = [job.source, ARCHIVE_SOURCE] if job is DEVICES else [job.source]
        candidates = [
            _find_restore_point(job, source, warehouse, schema_df, time)
            for source in sources
        ]
        restore_point = max(
            filter(None, candidates), key=lambda point: point.pulled_at, default=None
        )
        if not restore_point:
            step.row_count, step.message = (
                0,
                "No snapshot by then; left the table as it was",
            )
            return False
        snapshot_df = restore_point.rows
        if not set(schema_df.columns) <= set(snapshot_df.columns):
            snapshot_df = schema_df.unionByName(snapshot_df, allowMissingColumns=True)
        renamed_df = snapshot_df.withColumnsRenamed(dict(job.table_renames))
        step.row_count = table.replace(renamed_df, restore_point.progress)
    vacuum_stale_copies(table, ledger, job.name)
    return True


def _find_restore_point(
    job: SnapshotJob,
    source: Source,
    warehouse: Warehouse,
    schema_df: DataFrame,
    time: datetime,
) -> _RestorePoint | None:
    snapshots = warehouse.snapshots(source)
    for pull, receipt in sorted(snapshots.receipts().items(), reverse=True):
        if receipt.row_count and pull <= epoch_second(time):
            # Snapshots are keyed by whole second, so the exact pull time may be after the cutoff.
            snapshot_df = snapshots.read_for_merge(schema_df.schema, [pull])
            if pull_times := collect_pull_times(
                snapshot_df.filter(snapshot_df.pulled_at <= lit(time))
            ):
                progress = job.progress(
                    pull, receipt.edition if source is job.source else None
                )
                return _RestorePoint(
                    pull_times[-1],
                    filter_by_pulls(snapshot_df, pull_times[-1:]),
                    progress,
                )
    return None


def _read_record_ids(job: SnapshotJob, warehouse: Warehouse) -> DataFrame:
    record_id_expr = f"string({_RECORD_ID_COLUMNS.get(job.dataset, 'id')})"
    return (
        warehouse.table(job.table)
        .read()
        .selectExpr(f"'{job.name}'", record_id_expr, "pulled_at")
    )
