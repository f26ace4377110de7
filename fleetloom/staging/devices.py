"""Staging for devices from the latest pull's pages or the archive of earlier pulls.

Both sources are flattened to the same schema and share all derivations. Time-based columns use each
record's ``pulled_at`` as the reference time, so reprocessing a pull is deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper, when

from fleetloom.functions.devices import (
    is_cloud_host,
    is_server,
    os_columns,
    patch_percentage,
    stale_flag,
)
from fleetloom.functions.text import camel_to_words, null_if_in
from fleetloom.functions.times import SECOND, floor_timestamp, from_epoch_millis
from fleetloom.operators.dedupe import drop_copies, latest_per_key
from fleetloom.plans.staging import SnapshotJob
from fleetloom.sinks.snapshots import Source
from fleetloom.sources.landing import read_landed
from fleetloom.sources.pages import get_unreadable_pages
from fleetloom.sources.records import device_records_from_pages

EPOCH_COLUMNS = ["last_seen", "last_reboot", "last_audit_date", "creation_date"]
NESTED_COLUMNS = ["device_type", "antivirus", "patch_management", "udf"]

# Placeholders the source uses for missing strings.
NULL_PLACEHOLDERS = ("", "null")


def flatten_devices(records: DataFrame) -> DataFrame:
    """Flatten nested structs and convert epoch values to timestamps, leaving strings unchanged."""
    timestamp_columns = {name: from_epoch_millis(col(name)) for name in EPOCH_COLUMNS}
    nested_fields = [f"{name}.*" for name in NESTED_COLUMNS]
    flattened = records.selectExpr("*", *nested_fields, "udf.udf10 AS local_timezone")
    return flattened.drop(*NESTED_COLUMNS).withColumns(timestamp_columns)


def with_os_columns(devices: DataFrame) -> DataFrame:
    """Add the columns parsed from ``operating_system`` to flattened devices."""
    return devices.withColumns(os_columns(col("operating_system")))


def with_health_columns(devices: DataFrame) -> DataFrame:
    """Normalize hostname and statuses; add server and cloud tags, staleness and patch percentage."""
    last_seen = when(col("online"), floor_timestamp("pulled_at", SECOND)).otherwise(
        col("last_seen")
    )
    is_cloud = is_cloud_host(col("hostname"))
    return devices.withColumns(
        {
            "hostname": null_if_in(upper("hostname"), *NULL_PLACEHOLDERS),
            "antivirus_status": null_if_in(
                camel_to_words(col("antivirus_status")), *NULL_PLACEHOLDERS
            ),
            "patch_status": null_if_in(
                camel_to_words(col("patch_status")), *NULL_PLACEHOLDERS
            ),
            "is_server": is_server(col("category")),
            "adjusted_last_seen": last_seen,
            "patch_status_percentage": patch_percentage(
                col("patches_installed"), col("patches_approved_pending")
            ),
        }
    ).withColumns(
        {
            "no_audit_last_30_days": stale_flag("last_audit_date", "pulled_at"),
            "offline_last_30_days": stale_flag("adjusted_last_seen", "pulled_at"),
            "no_reboot_last_30_days": stale_flag("last_reboot", "pulled_at"),
            "cloud_category": when(is_cloud, "AWS"),
            "cloud_type": when(is_cloud, "Workspace"),
        }
    )


def staged_devices(records: DataFrame) -> DataFrame:
    """Flatten device records, add derived columns and replace placeholder strings with null."""
    return with_os_columns(
        with_health_columns(flatten_devices(records)).replace(
            list(NULL_PLACEHOLDERS), None
        )
    )


def staged_device_pages(pages: DataFrame) -> DataFrame:
    """Return one staged row per device on the readable pages. Supports batch and streaming input."""
    return staged_devices(device_records_from_pages(pages))


def read_device_history(spark: SparkSession, landing: str) -> DataFrame:
    """Read the archived snapshots as flattened rows, one per device and pull."""
    devices = flatten_devices(read_landed(spark, landing, "device_snapshots"))
    return drop_copies(devices, ["uid", "pulled_at"])


def read_latest_devices(spark: SparkSession, landing: str) -> DataFrame:
    """Read each device's latest archived record as a flattened row, including deleted devices."""
    devices = flatten_devices(read_landed(spark, landing, "device_snapshots"))
    return latest_per_key(devices, ["uid"], ["pulled_at"])


def read_active_devices(spark: SparkSession, landing: str) -> DataFrame:
    """Read the latest record of each device, excluding those marked as deleted."""
    return read_latest_devices(spark, landing).filter("deleted IS NOT TRUE")


DEVICES = SnapshotJob(
    dataset="devices",
    source=Source("rmm", "device_pages"),
    inputs=("device_pages",),
    transform=staged_device_pages,
    rejects=lambda _, pages: get_unreadable_pages(pages),
)


def stage_devices(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the landed device pages: one row per listed device, with all derived columns.

    Duplicate devices are preserved. Empty strings and the string 'null' become null.
    """
    return DEVICES.run_alone(spark, landing, warehouse)
