"""Device dashboard mart."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetloom.functions.times import DEFAULT_AS_OF
from fleetloom.operators.joins import skew_join
from fleetloom.plans.marts import Mart
from fleetloom.staging.devices import DEVICES
from fleetloom.staging.lifecycle import OS_LIFECYCLE, RELEASE_KEYS

# Output columns in order, mapped to their dashboard labels.
LABELS = {
    "id": "id",
    "uid": "UID",
    "hostname": "Hostname",
    "site_name": "Client",
    "category": "Category",
    "cloud_category": "Cloud Category",
    "cloud_type": "Cloud Type",
    "os_name": "OS",
    "os_type": "OS Type",
    "os_build": "OS Build Version",
    "eol_date": "OS EOL Date",
    "is_eol": "Is EOL",
    "os_is_lts": "OS is LTS",
    "is_server": "Is Server",
    "os_release_edition": "OS Release Edition",
    "release_info": "OS Release Info",
    "last_reboot": "Last Reboot",
    "no_reboot_last_30_days": "No Reboot Last 30 Days",
    "offline_last_30_days": "Offline Greater than 30 Days",
    "no_audit_last_30_days": "No Audit Last 30 Days",
    "online": "Is Online",
    "adjusted_last_seen": "Last Seen",
    "last_audit_date": "Last Audit",
    "creation_date": "Device Onboard Date",
    "local_timezone": "Local Timezone",
    "web_remote_url": "Web Remote URL",
    "patches_approved_pending": "Patches Pending",
    "patches_installed": "Patches Installed",
    "patch_status": "Patch Status",
    "patch_status_percentage": "Patch Status Percentage",
}


def device_dashboard(devices: DataFrame, releases: DataFrame, as_of: date) -> DataFrame:
    """Return one row per staged device and matching release, keeping unmatched devices."""
    devices_with_eol = skew_join(
        devices, releases.select(*RELEASE_KEYS, "eol_date"), RELEASE_KEYS, "left"
    )
    return devices_with_eol.withColumn("is_eol", is_end_of_life(as_of)).selectExpr(
        *LABELS
    )


def is_end_of_life(as_of: date) -> Column:
    """Return true if ``eol_date`` is on or before ``as_of``, or is null (to prompt a review)."""
    return coalesce(col("eol_date") <= lit(as_of), lit(True))


DEVICE_MART = Mart("devices", (DEVICES, OS_LIFECYCLE), device_dashboard, LABELS)


def mart_devices(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    newest_only: bool = False,
) -> DataFrame:
    """Rebuild the device dashboard: end-of-life date, patch state and staleness of each device.

    ``is_eol`` is true if the release has reached end of life by ``as_of``, or if no release
    matches. A device appears once per landed pull; ``newest_only`` uses only the latest pull.
    """
    return DEVICE_MART.run_alone(spark, landing, warehouse, as_of, newest_only)
