"""Device timeline mart, with each device's events and alerts in chronological order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.running import with_running_aggregates
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.activity import read_latest_events
from fleetloom.staging.alerts import read_latest_alerts
from fleetloom.staging.devices import read_latest_devices

_SORT_COLUMNS = ["occurred_at", "kind", "entry_id"]


def device_timeline(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild each device's numbered timeline of events and of alerts raised and resolved.

    For triage, every entry includes the open alert count and the most recent patch. A resolved
    alert whose resolution time is null or not after ``raised_at`` resolves at ``raised_at``.
    """
    devices = broadcast_if_small(
        read_latest_devices(spark, landing).selectExpr(
            "uid", "site_uid", "id AS device_id"
        )
    )
    events = read_latest_events(spark, landing).selectExpr(
        "device_id",
        "id AS entry_id",
        "category AS label",
        "'activity' AS kind",
        "activity_date AS occurred_at",
    )
    alerts = read_latest_alerts(spark, landing).filter("raised_at IS NOT NULL")
    alert_events = alerts.selectExpr(
        "device_uid AS uid",
        "alert_uid AS entry_id",
        "priority AS label",
        """stack(2, 'alert_raised', raised_at,
            'alert_resolved', IF(resolved, greatest(raised_at, resolved_on), NULL)
        ) AS (kind, occurred_at)""",
    )
    entries = skew_join(events, devices, ["device_id"]).unionByName(
        skew_join(alert_events, devices, ["uid"])
    )
    timeline = with_running_aggregates(
        entries.filter("occurred_at IS NOT NULL"),
        "uid",
        _SORT_COLUMNS,
        sums={
            "seq": lit(1),
            "open_alerts": expr(
                "decode(kind, 'alert_raised', 1, 'alert_resolved', -1, 0)"
            ),
        },
        lasts={
            "last_patch_id": expr(
                "IF(kind = 'activity' AND label = 'patch', entry_id, NULL)"
            )
        },
    )
    return Warehouse(spark, warehouse).replace_table(
        "marts.device_timeline",
        timeline.select(
            "uid",
            "seq",
            "site_uid",
            *_SORT_COLUMNS,
            "label",
            "open_alerts",
            "last_patch_id"
        ),
        "device_timeline",
    )
