"""Patch reports: outcomes, errors, retries, rollouts and side effects."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    when,
)

from fleetloom.functions.patches import (
    PATCH_FIELD_PATTERNS,
    failure_rate,
    count_outcomes,
)
from fleetloom.functions.times import (
    DAY,
    MILLIS_PER_MINUTE,
    elapsed_millis,
    to_utc_date,
)
from fleetloom.functions.zones import valid_timezone_or_null, local_hour
from fleetloom.operators.dedupe import top_n_per_key
from fleetloom.operators.joins import as_of_join, hint_sort_merge, skew_join
from fleetloom.operators.nearby import count_events_in_window
from fleetloom.operators.percentiles import exact_percentiles
from fleetloom.session import materialize
from fleetloom.staging.activity import read_latest_events
from fleetloom.staging.alerts import read_latest_alerts
from fleetloom.staging.devices import read_device_history, read_latest_devices


def patch_text_parse(spark: SparkSession, landing: str) -> DataFrame:
    """Extract title, KB article, result code, update source and message from each patch event."""
    return read_latest_events(spark, landing, "patch", *PATCH_FIELD_PATTERNS).select(
        "id", *PATCH_FIELD_PATTERNS
    )


def patch_outcomes_by_kb(spark: SparkSession, landing: str) -> DataFrame:
    """Report device count, failure rate, and mean and exact median install duration per KB article.

    Events without a KB number form a separate group. An install whose end precedes its start counts
    as an event but is excluded from the duration statistics.
    """
    detail_cols = ["kb_id", "success", "install_start", "install_end"]
    events = materialize(
        read_latest_events(spark, landing, "patch", *detail_cols)
        .withColumn("millis", elapsed_millis("install_start", "install_end"))
        .select("kb_id", "device_id", "success", "millis")
    )
    outcomes = events.groupBy("kb_id").agg(
        count("*").alias("events"),
        count_distinct("device_id").alias("devices"),
        *count_outcomes(events.success),
        avg("millis").alias("mean"),
    )
    medians = exact_percentiles(events, ["kb_id"], "millis", {"median": 0.5})
    return (
        skew_join(outcomes, medians, ["kb_id"], "left", match_nulls=True)
        .withColumns(
            {
                "failure_rate": failure_rate(col("succeeded"), col("failed")),
                "mean_minutes": col("mean") / MILLIS_PER_MINUTE,
                "median_minutes": col("median") / MILLIS_PER_MINUTE,
            }
        )
        .drop("mean", "median")
    )


def patch_top_errors(spark: SparkSession, landing: str, top: int = 3) -> DataFrame:
    """Rank each site's most frequent patch error codes, with their share of its failures."""
    error_counts = materialize(
        read_latest_events(spark, landing, "patch", "success", "hresult")
        .filter("NOT success AND site_id IS NOT NULL AND hresult IS NOT NULL")
        .groupBy("site_id", "hresult")
        .agg(count("*").alias("failures"), count_distinct("device_id").alias("devices"))
    )
    totals = error_counts.groupBy("site_id").agg(F.sum("failures").alias("total"))
    top_errors = top_n_per_key(
        error_counts, ["site_id"], [desc("failures"), "hresult"], top, "error_rank"
    )
    return top_errors.join(totals, "site_id").selectExpr(
        "site_id",
        "error_rank",
        "hresult",
        "failures",
        "devices",
        "failures / total AS share",
    )


def patch_retry_outcomes(spark: SparkSession, landing: str) -> DataFrame:
    """Classify each patch's outcome on each device as 'first_try', 'recovered' or 'failing'.

    Returns one row per device and patch. ``failures_before_success`` counts failures strictly
    before the first success, or all failures if the install never succeeded.
    """
    keys = ["device_id", "patch_uid"]
    attempts = materialize(_install_attempts(spark, landing))
    first_successes = (
        attempts.filter("success")
        .groupBy(*keys)
        .agg(F.min("time").alias("first_success_at"))
    )
    return (
        skew_join(attempts, first_successes, keys, "left")
        .groupBy(*keys)
        .agg(
            count("*").alias("attempts"),
            F.min("time").alias("first_attempt_at"),
            F.max("time").alias("last_attempt_at"),
            F.min("first_success_at").alias("first_success_at"),
            expr(
                "count_if((time < first_success_at) IS NOT FALSE) AS failures_before_success"
            ),
        )
        .selectExpr(
            "*",
            "unix_seconds(first_success_at) - unix_seconds(first_attempt_at) AS seconds_to_success",
            """CASE WHEN first_success_at IS NULL THEN 'failing'
                    WHEN failures_before_success = 0 THEN 'first_try'
                    ELSE 'recovered' END AS outcome""",
        )
    )


def patch_rollout_curve(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each patch's cumulative daily coverage of the devices that attempted to install it.

    A device counts as patched from the day of its first success. Days with no newly patched devices
    are omitted.
    """
    # Devices with no successful install have a null day and only count toward the denominator.
    daily_counts = (
        _install_attempts(spark, landing)
        .groupBy("patch_uid", "device_id")
        .agg(F.min(when(col("success"), to_utc_date("time"))).alias("day"))
        .groupBy("patch_uid", "day")
        .agg(count("*").alias("new_devices"))
    )
    patch_window = Window.partitionBy("patch_uid")
    patched = F.sum("new_devices").over(patch_window.orderBy(asc_nulls_last("day")))
    return daily_counts.withColumns(
        {
            "patched_devices": patched,
            "coverage": patched / F.sum("new_devices").over(patch_window),
        }
    ).filter("day IS NOT NULL")


def patch_events_point_in_time(spark: SparkSession, landing: str) -> DataFrame:
    """Join each patch event to the device's state as of the event time.

    Uses the device's latest snapshot at or before the event, with no lookback limit. Snapshot
    columns are null if there is no match.
    """
    events = read_latest_events(
        spark, landing, "patch", "device_uid", "success"
    ).select("id", "activity_date", "device_uid", "success")
    snapshots = read_device_history(spark, landing).selectExpr(
        "uid AS device_uid",
        "pulled_at AS snapshot_at",
        "site_uid",
        "operating_system",
        "reboot_required",
        "patches_approved_pending",
    )
    return as_of_join(events, snapshots, "device_uid", "activity_date", "snapshot_at")


def alerts_around_patches(
    spark: SparkSession, landing: str, reach: timedelta = DAY
) -> DataFrame:
    """Compare device alert counts before and after installs to identify problematic patches.

    Returns one row per patch, aggregated over its successful installs. An alert within ``reach`` of
    multiple installs is counted once for each.
    """
    installs = (
        read_latest_events(
            spark, landing, "patch", "device_uid", "patch_uid", "success"
        )
        .filter("action = 'install' AND success")
        .selectExpr("device_uid", "patch_uid", "activity_date AS time")
    )
    alerts = read_latest_alerts(spark, landing).selectExpr(
        "device_uid", "raised_at AS time"
    )
    return (
        count_events_in_window(
            installs.dropna(), alerts.dropna(), "device_uid", "time", reach
        )
        .groupBy("patch_uid")
        .agg(
            expr("sum(copies) AS installs"),
            expr("sum(copies * events_before) AS alerts_before"),
            expr("sum(copies * events_after) AS alerts_after"),
            expr("sum(IF(events_after > 0, copies, 0)) AS installs_with_alert"),
        )
    )


def maintenance_window_adherence(
    spark: SparkSession, landing: str, opens_at_hour: int = 23, window_hours: int = 6
) -> DataFrame:
    """Count each site's installs starting inside and outside the maintenance window, in local time.

    A device's time zone comes from its tenth custom field. If that is not an exact IANA name, its
    installs are counted under ``unknown_zone``.
    """
    install_starts = read_latest_events(
        spark, landing, "patch", "device_uid", "install_start"
    ).selectExpr("device_uid AS uid", "install_start")
    devices = read_latest_devices(spark, landing).select(
        "uid", "site_uid", valid_timezone_or_null(spark, "local_timezone").alias("zone")
    )
    hours_since_open = pmod(
        local_hour("install_start", col("zone")) - opens_at_hour, lit(24)
    )
    return (
        skew_join(install_starts.dropna(), hint_sort_merge(devices), ["uid"])
        .withColumn("inside", hours_since_open < window_hours)
        .groupBy("site_uid")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(inside) AS in_window"),
            expr("count_if(NOT inside) AS out_of_window"),
            expr("count_if(inside IS NULL) AS unknown_zone"),
        )
    )


def _install_attempts(spark: SparkSession, landing: str) -> DataFrame:
    return (
        read_latest_events(spark, landing, "patch", "patch_uid", "success")
        .filter("action = 'install'")
        .selectExpr("device_id", "patch_uid", "success", "activity_date AS time")
        .dropna()
    )
