"""Alert trend reports: resolution times, backlog, alert storms and disk usage forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    regr_slope,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from fleetloom.functions.alerts import (
    DISK_CLASS,
    MISSING_PLACEHOLDER,
    OFFLINE_CLASS,
    percent_free,
)
from fleetloom.functions.text import null_if_in
from fleetloom.functions.times import (
    MILLIS_PER_DAY,
    MILLIS_PER_MINUTE,
    elapsed_millis,
    to_utc_date,
)
from fleetloom.operators.joins import skew_join
from fleetloom.operators.percentiles import exact_percentiles
from fleetloom.operators.sessions import with_session_start
from fleetloom.session import materialize
from fleetloom.staging.alerts import read_latest_alerts

MIN_DISK_READINGS = 3

# Disks losing fewer percentage points of free space per day than this are considered stable.
STEADY_DISK_SLOPE = 0.001


def alert_resolution_times(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the mean and exact percentiles of resolution time by priority and alert class.

    Durations only cover ``timed_alerts``: resolved alerts with valid, correctly ordered timestamps.
    """
    group_keys = ["priority", "alert_class"]
    alerts = materialize(
        read_latest_alerts(spark, landing, "alert_class").select(
            null_if_in(col("priority"), MISSING_PLACEHOLDER).alias("priority"),
            "alert_class",
            "resolved",
            when(col("resolved"), elapsed_millis("raised_at", "resolved_on")).alias(
                "millis"
            ),
        )
    )
    counts = alerts.groupBy(*group_keys).agg(
        count("*").alias("alerts"),
        count_if("resolved").alias("resolved_alerts"),
        count("millis").alias("timed_alerts"),
        avg("millis").alias("mean"),
    )
    percentiles = exact_percentiles(
        alerts, group_keys, "millis", {"median": 0.5, "p90": 0.9}
    )
    duration_cols = ["mean", "median", "p90"]
    return (
        skew_join(counts, percentiles, group_keys, "left", match_nulls=True)
        .withColumns(
            {f"{name}_minutes": col(name) / MILLIS_PER_MINUTE for name in duration_cols}
        )
        .drop(*duration_cols)
    )


def alert_backlog_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Count opened, closed and outstanding alerts per account and day.

    Each account's date range runs from its first opened alert to its last opened or closed alert,
    including days with no activity.
    """
    opened_date = to_utc_date("raised_at")
    # Fall back to the opened date if a resolved alert's resolution time is missing or precedes it.
    closed_date = when(
        col("resolved"), greatest(opened_date, to_utc_date("resolved_on"))
    )
    daily_counts = (
        read_latest_alerts(spark, landing)
        .filter("raised_at IS NOT NULL")
        .select(
            "account_uid",
            posexplode(array(opened_date, closed_date)).alias("closing", "day"),
        )
        .filter("day IS NOT NULL")
        .groupBy("account_uid", "day")
        .agg(expr("sum(1 - closing) AS opened"), expr("sum(closing) AS closed"))
    )
    account_window = Window.partitionBy("account_uid").orderBy("day")
    fill_until = coalesce(date_sub(lead("day").over(account_window), 1), "day")
    backlog = F.sum(daily_counts.opened - daily_counts.closed).over(account_window)
    return (
        daily_counts.withColumns({"until": fill_until, "open_at_end": backlog})
        .withColumn("days_since", expr("explode(sequence(0, datediff(until, day)))"))
        .selectExpr(
            "account_uid",
            "date_add(day, days_since) AS day",
            "IF(days_since = 0, opened, 0) AS opened",
            "IF(days_since = 0, closed, 0) AS closed",
            "open_at_end",
        )
    )


def alert_storms(
    spark: SparkSession,
    landing: str,
    lull: timedelta = timedelta(minutes=10),
    min_devices: int = 3,
) -> DataFrame:
    """Detect alert storms by sessionizing each site's alerts with a maximum gap of ``lull``.

    Returns one row per session affecting at least ``min_devices`` devices. Session length is
    unbounded. A high ``offline_alerts`` count suggests a site outage.
    """
    alerts = (
        read_latest_alerts(spark, landing, "alert_class")
        .dropna(subset=["site_uid", "raised_at"])
        .withColumn("offline", col("alert_class") == OFFLINE_CLASS)
        .select("site_uid", "raised_at", "device_uid", "offline")
    )
    return (
        with_session_start(alerts, ["site_uid"], "raised_at", lull)
        .groupBy("site_uid", "started_at")
        .agg(
            F.max("raised_at").alias("ended_at"),
            count("*").alias("alerts"),
            count_distinct("device_uid").alias("devices"),
            count_if("offline").alias("offline_alerts"),
        )
        .filter(col("devices") >= min_devices)
    )


def disk_full_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast when each disk will be full using linear regression on its disk usage alerts.

    The least-squares fit of percent free requires at least three readings spanning a day or more.
    ``days_to_full`` is measured from the last reading, and is null if the disk isn't filling up.
    """
    alerts = read_latest_alerts(
        spark, landing, "alert_class", "disk_name", "total_volume", "free_space"
    )
    readings = alerts.filter(
        (alerts.alert_class == DISK_CLASS) & (alerts.total_volume > 0)
    ).select(
        "device_uid",
        "disk_name",
        unix_millis("raised_at").alias("millis"),
        percent_free(alerts.free_space, alerts.total_volume).alias("percent"),
    )
    slope = regr_slope("percent", "millis")
    last_millis = F.max("millis")
    trends = (
        readings.dropna()
        .groupBy("device_uid", "disk_name")
        .agg(
            count("*").alias("readings"),
            timestamp_millis(last_millis).alias("last_reading_at"),
            (slope * MILLIS_PER_DAY).alias("slope_per_day"),
            (avg("percent") + slope * (last_millis - avg("millis"))).alias(
                "fitted_percent"
            ),
            (last_millis - F.min("millis")).alias("span"),
        )
    )
    days_left = greatest(
        try_divide(trends.fitted_percent, -trends.slope_per_day), lit(0.0)
    )
    return (
        trends.filter(
            (trends.readings >= MIN_DISK_READINGS) & (trends.span >= MILLIS_PER_DAY)
        )
        .withColumn(
            "days_to_full", when(trends.slope_per_day < -STEADY_DISK_SLOPE, days_left)
        )
        .drop("span")
    )
