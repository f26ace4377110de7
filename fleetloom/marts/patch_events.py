"""Patch dashboard mart."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc_nulls_first,
    lit,
    sort_array,
    struct,
)

from fleetloom.functions.patches import install_minutes
from fleetloom.functions.times import DEFAULT_AS_OF
from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.numbering import add_row_numbers
from fleetloom.plans.marts import Mart
from fleetloom.session import run_concurrently, materialize
from fleetloom.staging.activity import PATCH_ACTIVITY, latest_patch_events
from fleetloom.staging.devices import DEVICES
from fleetloom.staging.lifecycle import OS_LIFECYCLE

# Output columns in order, mapped to their dashboard labels.
LABELS = {
    "row_id": "id",
    "activity_id": "Activity ID",
    "action": "Activity Action",
    "activity_date": "Activity Date",
    "site_name": "Client",
    "device_uid": "Device UID",
    "device_hostname": "Hostname",
    "os_name": "OS",
    "os_type": "OS Type",
    "os_build": "OS Build Version",
    "eol_date": "OS EOL Date",
    "is_eol": "Is EOL",
    "os_is_lts": "OS is LTS",
    "local_timezone": "Local Timezone",
    "last_reboot": "Last Reboot",
    "type": "Device Type",
    "creation_date": "Device Creation Date",
    "patch_status": "Patch Status",
    "patch_status_percentage": "Patch Status Percentage",
    "patches_approved_pending": "Patches Approved Pending",
    "patch_title": "Patch Title",
    "source_forwarded_ip": "Source IP",
    "hresult": "HResult",
    "kb_id": "Patch KB",
    "patch_activity_action": "Patch Activity Action",
    "patch_activity_success": "Patch Successful",
    "install_minutes": "Patch Install Time (in minutes)",
    "last_audit_date": "Last Audit Date",
    "no_audit_last_30_days": "No Audit Last 30 Days",
    "offline_last_30_days": "Offline Last 30 Days",
    "no_reboot_last_30_days": "No Reboot Last 30 Days",
}

_EDITION_COLUMNS = ["eol_date", "is_eol", "os_is_lts"]


def patch_dashboard(
    activity: DataFrame, devices: DataFrame, releases: DataFrame, as_of: date
) -> DataFrame:
    """Return one numbered row per event, device record and release matching the device's build.

    Releases are joined on build only, so an event appears once for each edition of its build.
    """
    minutes = install_minutes(
        "patch_activity_patch_install_start", "patch_activity_patch_install_end"
    )
    events = latest_per_key(
        activity.withColumn("install_minutes", minutes), ["id"], ["pulled_at"]
    )
    editions = releases.withColumn(
        "is_eol", coalesce(releases.eol_date <= lit(as_of), lit(False))
    )
    # collect_list is safe here: a build has only a few editions, regardless of fleet size.
    editions_by_build = editions.groupBy("os_build").agg(
        sort_array(collect_list(struct(*_EDITION_COLUMNS))).alias("editions")
    )
    display_columns = [
        name for name in LABELS if name not in {"row_id", *_EDITION_COLUMNS}
    ]
    device_columns = [
        name
        for name in display_columns
        if name in set(devices.columns) - set(events.columns)
    ]
    event_columns = [name for name in display_columns if name in events.columns]
    device_states = skew_join(
        devices.selectExpr("uid AS device_uid", *device_columns),
        editions_by_build,
        ["os_build"],
    )
    # A sort evaluates its input twice (once to sample it), so materialize both parsed sides first.
    join_inputs = run_concurrently(
        events.sparkSession,
        lambda: materialize(events.selectExpr("id AS activity_id", *event_columns)),
        lambda: broadcast_if_small(device_states),
    )
    joined = skew_join(*join_inputs, ["device_uid"]).selectExpr(
        *display_columns, "editions"
    )
    # A device may appear twice; also ordering by its columns keeps row numbers deterministic.
    return add_row_numbers(
        joined, ["activity_id", *device_columns], "row_id", "editions"
    ).selectExpr(*LABELS)


# When events are staged on the fly, only the versions shown on the dashboard need staging.
_PATCH_EVENTS_JOB = replace(
    PATCH_ACTIVITY, transform=latest_patch_events, drops_copies=False
)

PATCH_EVENT_MART = Mart(
    "patch_events", (_PATCH_EVENTS_JOB, DEVICES, OS_LIFECYCLE), patch_dashboard, LABELS
)


def mart_patch_events(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    newest_only: bool = False,
) -> DataFrame:
    """Rebuild the patch dashboard and return it sorted by descending install time, nulls first.

    With ``newest_only``, only the latest device pull and the latest event pull are used.
    """
    dashboard = PATCH_EVENT_MART.run_alone(
        spark, landing, warehouse, as_of, newest_only
    )
    # Sorting by row_id too avoids skew when many rows have the same or a null install time.
    return dashboard.orderBy(desc_nulls_first("install_minutes"), "row_id")
