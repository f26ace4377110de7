"""Prepare pulls for the device archive and export the archive as dated snapshots."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from fleetloom.operators.dedupe import drop_copies
from fleetloom.plans.backlog import find_backlog
from fleetloom.session import run_concurrently
from fleetloom.sinks.snapshots import FILE_TYPES, Source
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import filter_by_pulls, collect_pull_times, read_landed
from fleetloom.sources.records import archivable_devices
from fleetloom.staging.devices import flatten_devices, staged_devices

ARCHIVE_SOURCE = Source("rmm", "devices")
EXPORT_SOURCE = Source("rmm", "device_export")
EXPORT_COLUMNS = [
    "uid",
    "pulled_at",
    "id",
    "site_name",
    "hostname",
    "description",
    "last_logged_in_user",
    "online",
    "patches_installed",
]

_FEEDS = ["device_snapshots"]


def unarchived_device_records(spark: SparkSession, landing: str) -> DataFrame:
    """Return records from landed device pages that are not yet archived, in the archive's schema.

    Appending the result to ``device_snapshots`` archives the pull, so later calls return no rows.
    """
    pages = read_landed(spark, landing, "device_pages")
    archived = filter_by_pulls(
        read_landed(spark, landing, "device_snapshots"), collect_pull_times(pages)
    )
    keys = archived.select("uid", "pulled_at").distinct()
    return (
        archivable_devices(pages)
        .join(keys, keys.columns, "left_anti")
        .select(archived.columns)
    )


def backfill_device_snapshots(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    restage: Collection[datetime] = (),
) -> DataFrame:
    """Backfill dated snapshots from the archived device pulls and return the manifest.

    Only pulls that have an unprocessed file or are in ``restage`` are written. The manifest's paths
    and counts are read from the stored files.
    """
    snapshots = Warehouse(spark, warehouse).snapshots(ARCHIVE_SOURCE)
    backlog = find_backlog(
        landing, _FEEDS, snapshots, "backfill_device_snapshots", restage
    )
    records = backlog.without_copies(*backlog.inputs, ["uid", "pulled_at"])
    staged_df = ARCHIVE_SOURCE.stamp(staged_devices(records))
    backlog.publish(staged_df, ["uid"], is_by_pull=True)
    return (
        snapshots.read(staged_df.schema, backlog.pulls)
        .groupBy("pulled_at", snapshots.path_of_row().alias("snapshot_path"))
        .agg(
            count("*").alias("row_count"),
            expr("count_if(os_type = 'Microsoft') AS windows_devices"),
            F.sum("offline_last_30_days").alias("offline_devices"),
        )
    )


def snapshot_export_formats(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    file_types: Sequence[str] = tuple(FILE_TYPES),
) -> DataFrame:
    """Export the device archive in each file format and return the rows read back from the files.

    Empty strings are exported as null because CSV cannot distinguish the two. All other values
    round-trip exactly.
    """
    target = Warehouse(spark, warehouse)
    exports = {
        file_type: target.snapshots(EXPORT_SOURCE, file_type)
        for file_type in file_types
    }

    def export(file_type: str) -> DataFrame:
        snapshots = exports[file_type]
        backlog = find_backlog(landing, _FEEDS, snapshots, "snapshot_export_formats")
        devices = flatten_devices(*backlog.inputs).select(*EXPORT_COLUMNS)
        export_df = drop_copies(devices, ["uid", "pulled_at"]).replace("", None)
        backlog.publish(export_df, ["uid"])
        round_trip_df = snapshots.read(export_df.schema, backlog.pulls)
        return round_trip_df.select(lit(file_type).alias("file_type"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(export, file_type) for file_type in exports]),
    )
