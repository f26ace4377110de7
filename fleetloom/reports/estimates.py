"""Approximate metrics that use fixed-size sketches to avoid the large shuffles of exact ones."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
)

from fleetloom.functions.times import MILLIS_PER_MINUTE, elapsed_millis, to_utc_date
from fleetloom.sources.landing import read_landed
from fleetloom.staging.activity import flatten_activity, read_latest_events

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_active_devices(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate daily and trailing seven-day active device counts per category."""
    daily_sketches = (
        flatten_activity(read_landed(spark, landing, "activity_logs"))
        .select("category", to_utc_date("activity_date").alias("day"), "device_id")
        .dropna()
        .groupBy("category", "day")
        .agg(hll_sketch_agg("device_id", DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("days_later", expr("explode(sequence(0, 6))"))
        .groupBy("category", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(daily_estimate).alias("devices_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices_7_days"),
        )
        .filter("devices_day IS NOT NULL")
    )


def approx_install_time_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate each patch's p50, p90 and p99 install durations, to size maintenance windows."""
    percentiles = [50, 90, 99]
    minutes = elapsed_millis("install_start", "install_end") / MILLIS_PER_MINUTE
    quantiles = percentile_approx(
        "minutes", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        read_latest_events(
            spark, landing, "patch", "patch_uid", "install_start", "install_end"
        )
        .select("patch_uid", minutes.alias("minutes"))
        .dropna()
        .groupBy("patch_uid")
        .agg(
            count("*").alias("installs"),
            *[quantiles[i].alias(f"p{p}_minutes") for i, p in enumerate(percentiles)],
        )
    )


def approx_noisy_devices(
    spark: SparkSession, landing: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter devices in each pull, counting duplicate rows because they add load.

    Every device with at least ``share`` of a pull's rows is reported, and none with less than half
    of that. The frequent-items sketch is sized so that its error is under a tenth of ``share``.
    """
    top_k = ceil(2 / share)
    max_items_tracked = ceil(40 / share)
    pulls = (
        read_landed(spark, landing, "activity_logs")
        .filter("device_id IS NOT NULL")
        .groupBy("pulled_at")
        .agg(
            expr(f"approx_top_k(device_id, {top_k}, {max_items_tracked}) AS busiest"),
            count("*").alias("pull_rows"),
        )
    )
    devices = pulls.select(
        "pulled_at", inline("busiest").alias("device_id", "estimated_rows"), "pull_rows"
    )
    return devices.filter(devices.estimated_rows >= 0.75 * share * devices.pull_rows)
