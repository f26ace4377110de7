"""Streaming jobs for device records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, month, year

from fleetloom.functions.times import to_utc_date
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.pages import get_unreadable_pages
from fleetloom.staging.devices import (
    DEVICES,
    flatten_devices,
    staged_device_pages,
    with_health_columns,
    with_os_columns,
)
from fleetloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, upsert_once
from fleetloom.streaming.state import track_latest_by_key


def stream_device_pages(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stage device pages as they land, partitioned by pull date.

    Unreadable pages are quarantined. All staged columns are written, but only the main ones are
    returned.
    """
    job = StreamJob("device_pages", Warehouse(spark, warehouse), pace)
    pages = job.source(landing, "device_pages")
    devices = DEVICES.source.stamp(staged_device_pages(pages))
    pull_date = to_utc_date("pulled_at")
    partition_columns = {
        "year": year(pull_date),
        "month": month(pull_date),
        "day": dayofmonth(pull_date),
    }
    job.run(
        job.to_files(
            devices.withColumns(partition_columns), "devices", list(partition_columns)
        ),
        job.to_files(get_unreadable_pages(pages), "quarantine"),
    )
    return job.read_files("devices", devices).selectExpr(
        "page_id",
        "item_no",
        "pulled_at",
        "uid",
        "site_uid",
        "hostname",
        "is_server",
        "os_type",
        "os_build",
        "os_release_edition",
        "release_info",
        "adjusted_last_seen",
        "offline_last_30_days",
        "patch_status",
        "patch_status_percentage",
    )


def stream_device_latest(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Keep each device's newest record in 'live.devices', in whatever order the records arrive.

    The stream's state knows each device's newest record, so a batch reads nothing of the table and
    appends one row for each of its devices, however large the fleet.
    """
    job = StreamJob("device_latest", Warehouse(spark, warehouse), pace)
    table = job.warehouse.keyed_table("live.devices")
    snapshots = flatten_devices(job.source(landing, "device_snapshots"))
    records = with_os_columns(with_health_columns(snapshots)).selectExpr(
        "uid",
        "pulled_at",
        "site_uid",
        "hostname",
        "online",
        "deleted",
        "os_type",
        "os_build",
        "adjusted_last_seen",
        "patch_status_percentage",
    )
    latest_records = track_latest_by_key(records, "uid", ["pulled_at"])
    return job.maintain(
        table, latest_records, partial(upsert_once, table, keys=["uid"])
    )
