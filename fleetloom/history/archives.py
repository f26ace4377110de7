"""Incremental loading and compaction of the raw archives of landed record tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, trunc, unix_micros

from fleetloom.functions.times import to_utc_date
from fleetloom.operators.joins import skew_join
from fleetloom.plans.incremental import plan_pending_runs
from fleetloom.session import run_concurrently
from fleetloom.sinks.compaction import TARGET_FILE_MB, compact, get_file_stats
from fleetloom.sinks.ledger import Ledger
from fleetloom.sinks.retention import vacuum_stale_copies
from fleetloom.sinks.tables import PartitionSpec, Table
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.arrivals import filter_by_files
from fleetloom.sources.landing import filter_by_pulls

# Maps each archived table to its record key column. Several rows may share a key.
RECORD_KEYS = {
    "activity_logs": "id",
    "alert_feed": "alert_uid",
    "device_snapshots": "uid",
}


def get_archive_table(warehouse: Warehouse, source: str) -> Table:
    """Return 'archive.<source>', partitioned by month. Loads write separate files for each pull."""
    partition_spec = PartitionSpec(
        trunc(to_utc_date("pulled_at"), "month"), apart=unix_micros("pulled_at")
    )
    return warehouse.table(f"archive.{source}", partition_spec)


def get_tombstone_table(warehouse: Warehouse, source: str) -> Table:
    """Return the table of keys purged from an archive.

    A tombstone excludes its key's rows pulled up to ``purged_until``, or all of them if it is null.
    """
    return warehouse.table(f"compliance.purged_{source}")


def join_tombstones(
    df: DataFrame, warehouse: Warehouse, source: str, how: str
) -> DataFrame:
    """Semi- or anti-join rows of ``source`` with its tombstone table."""
    is_covered = expr("purged_until IS NULL OR pulled_at <= purged_until")
    tombstones = get_tombstone_table(warehouse, source).read()
    return skew_join(df, tombstones, [RECORD_KEYS[source]], how, is_covered)


def update_archive(
    landing: str, warehouse: Warehouse, ledger: Ledger, source: str
) -> Table:
    """Append rows from unprocessed landing files to the archive, including duplicates.

    Tombstoned rows are excluded, even if they are redelivered.
    """
    table = get_archive_table(warehouse, source)
    for run in plan_pending_runs(landing, [source], table):
        with ledger.step(f"archive_{source}", "append") as step:
            [df] = run.inputs
            if run.replaces_files:
                # A replacement file may contain rows that are already archived.
                df = df.exceptAll(filter_by_pulls(table.read(), run.pulls))
            else:
                df = filter_by_files(df, run.arrivals.unseen_files())
            if get_tombstone_table(warehouse, source).exists():
                df = join_tombstones(df, warehouse, source, "left_anti")
            step.row_count = table.append(df, run.progress)
    return table


def compact_stored_tables(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    target_file_mb: float = TARGET_FILE_MB,
) -> DataFrame:
    """Update the archives, compact their small files, and return statistics per monthly partition.

    The before and after file and byte counts cover everything in storage, including superseded
    files from earlier calls. Jobs never delete those; the 'show_old_copies' command lists them.
    """
    target = Warehouse(spark, warehouse)

    def compact_archive(source: str, ledger: Ledger) -> DataFrame:
        table = update_archive(landing, target, ledger, source)
        stats_before = get_file_stats(spark, table.folders() + table.superseded())
        with ledger.step(f"archive_{source}", "compact") as step:
            step.row_count = compact(table, target_file_mb)
        remaining_copies = vacuum_stale_copies(table, ledger, f"archive_{source}")
        stats_after = get_file_stats(
            spark, table.folders() + [copy.folder for copy in remaining_copies]
        )
        file_stats = spark.createDataFrame(
            [
                (month, *stats_before[month], *stats_after[month])
                for month in stats_before
                if month
            ],
            """month string, files_before long, bytes_before long,
            files_after long, bytes_after long""",
        )
        row_stats = (
            table.read()
            .groupBy(table.filing.by.cast("string").alias("month"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("pulled_at").alias("pulls"),
                count_distinct(RECORD_KEYS[source]).alias("records"),
            )
        )
        return row_stats.join(file_stats, "month").selectExpr(
            f"'{source}' AS source",
            "date(month) AS month",
            *row_stats.columns[1:],
            *[
                f"{metric}_{phase}"
                for metric in ("files", "bytes")
                for phase in ("before", "after")
            ],
        )

    with target.run() as ledger:
        monthly_stats = run_concurrently(
            spark, *[partial(compact_archive, source, ledger) for source in RECORD_KEYS]
        )
    return reduce(DataFrame.union, monthly_stats)
