"""Consistency checks across feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from fleetloom.functions.text import normalize_match_key
from fleetloom.sources.landing import filter_by_pulls, collect_pull_times, read_landed
from fleetloom.staging.assets import HARDWARE_ASSETS
from fleetloom.staging.devices import read_active_devices
from fleetloom.staging.sites import get_sites_per_pull


def site_count_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Compare the device count that each site reports with the devices listed in the same pull.

    Only pulls present in both feeds are compared. ``status`` is 'match', 'mismatch',
    'not_reported', or 'site_missing' if devices reference a site that wasn't listed.
    """
    pages = read_landed(spark, landing, "site_pages")
    records = read_landed(spark, landing, "device_snapshots")
    common_pulls = sorted(
        set(collect_pull_times(pages)) & set(collect_pull_times(records))
    )
    reported = get_sites_per_pull(
        filter_by_pulls(pages, common_pulls), "number_of_devices"
    ).selectExpr(
        "pulled_at",
        "site_uid",
        "number_of_devices AS reported_devices",
        "true AS has_site",
    )
    listed = (
        filter_by_pulls(records, common_pulls)
        .groupBy("pulled_at", "site_uid")
        .agg(count_distinct("uid").alias("listed_devices"))
    )
    return (
        reported.join(listed, ["pulled_at", "site_uid"], "full")
        .fillna({"listed_devices": 0})
        .selectExpr(
            "* EXCEPT (has_site)",
            "reported_devices - listed_devices AS difference",
            """CASE WHEN has_site IS NULL THEN 'site_missing'
                    WHEN reported_devices IS NULL THEN 'not_reported'
                    WHEN reported_devices = listed_devices THEN 'match'
                    ELSE 'mismatch' END AS status""",
        )
    )


def asset_device_reconciliation(spark: SparkSession, landing: str) -> DataFrame:
    """Match assets with devices by serial number, to find unmonitored and unrecorded machines.

    Returns one row per account and serial number, ignoring case and surrounding spaces. ``status``
    is 'matched', 'asset_only', 'device_only', or 'ambiguous' if the match is not one-to-one.
    """
    assets = HARDWARE_ASSETS.rows(spark, landing).selectExpr(
        "account_uid", "serial", "uid AS asset_id"
    )
    devices = read_active_devices(spark, landing).selectExpr(
        "account_uid", "udf1 AS serial", "uid AS device_uid"
    )
    return (
        assets.filter("asset_id IS NOT NULL")
        .unionByName(devices, allowMissingColumns=True)
        .withColumn("serial", normalize_match_key(col("serial")))
        .filter("serial IS NOT NULL")
        .distinct()
        .groupBy("account_uid", "serial")
        .agg(
            count("asset_id").alias("assets"),
            count("device_uid").alias("devices"),
            F.min("asset_id").alias("asset_id"),
            F.min("device_uid").alias("device_uid"),
        )
        .selectExpr(
            "*",
            """CASE WHEN devices = 0 THEN 'asset_only'
                    WHEN assets = 0 THEN 'device_only'
                    WHEN assets = 1 AND devices = 1 THEN 'matched'
                    ELSE 'ambiguous' END AS status""",
        )
    )
