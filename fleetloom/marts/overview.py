"""Device overview mart, with one summary row per device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetloom.operators.joins import join_facets, skew_join
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.activity import read_latest_events
from fleetloom.staging.alerts import read_latest_alerts
from fleetloom.staging.devices import (
    read_latest_devices,
    with_health_columns,
    with_os_columns,
)


def device_overview(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table that joins each device's state with its patch, job and alert history.

    Events and alerts are aggregated per device first, so a noisy device cannot skew the joins.
    """
    devices = with_os_columns(
        with_health_columns(read_latest_devices(spark, landing))
    ).selectExpr(
        "uid",
        "site_uid",
        "hostname",
        "os_type",
        "patch_status_percentage",
        "id AS device_id",
    )
    activity_stats = (
        read_latest_events(spark, landing, None, "success")
        .groupBy("device_id")
        .agg(
            expr("count_if(category = 'patch') AS patch_events"),
            expr("count_if(category = 'patch' AND NOT success) AS patch_failures"),
            expr("count_if(category = 'job') AS job_events"),
            expr("count_if(category = 'remote') AS remote_events"),
            F.max("activity_date").alias("last_activity_at"),
        )
    )
    alert_stats = (
        read_latest_alerts(spark, landing)
        .groupBy(col("device_uid").alias("uid"))
        .agg(
            count("*").alias("alerts"),
            expr("count_if(feed = 'open') AS open_alerts"),
            F.max("raised_at").alias("last_alert_at"),
        )
    )
    devices_with_activity = skew_join(
        devices, activity_stats, ["device_id"], "left"
    ).drop("device_id")
    overview = join_facets(devices_with_activity, [alert_stats], "uid")
    count_columns = [name for name, dtype in overview.dtypes if dtype == "bigint"]

    target = Warehouse(spark, warehouse)
    filled = overview.fillna(0, count_columns)
    return target.replace_table("marts.device_overview", filled, "device_overview")
