"""Device reports: operating systems, health, custom fields and decommission candidates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetloom.functions.devices import stale_flag
from fleetloom.functions.times import DAY, to_micros, micros_between
from fleetloom.operators.joins import skew_join
from fleetloom.sources.landing import read_landed
from fleetloom.sources.schemas import CUSTOM_FIELDS
from fleetloom.staging.activity import flatten_activity
from fleetloom.staging.alerts import flatten_alerts
from fleetloom.staging.devices import (
    NULL_PLACEHOLDERS,
    read_active_devices,
    read_device_history,
    read_latest_devices,
    with_health_columns,
    with_os_columns,
)

PROTECTED_STATUS = "RunningAndUpToDate"


def device_os_parse(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each snapshot's OS string into name, build, family, edition and release."""
    devices = read_device_history(spark, landing).select(
        "uid", "pulled_at", "operating_system"
    )
    return with_os_columns(devices).drop("operating_system")


def device_health_flags(spark: SparkSession, landing: str) -> DataFrame:
    """Derive each snapshot's tags, status labels, 30-day staleness flags and patch percentage."""
    return with_health_columns(read_device_history(spark, landing)).selectExpr(
        "uid",
        "pulled_at",
        "hostname",
        "cloud_category",
        "cloud_type",
        "is_server",
        "antivirus_status",
        "patch_status",
        "adjusted_last_seen",
        "no_audit_last_30_days",
        "offline_last_30_days",
        "no_reboot_last_30_days",
        "patch_status_percentage",
    )


def site_health_scorecard(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize patching, antivirus coverage, reboots and staleness for each site's active devices.

    Each device is assigned to the site in its latest snapshot, or excluded if that snapshot marks
    it deleted. A device is protected if its antivirus is running and up to date.
    """
    devices = read_active_devices(spark, landing)
    devices = devices.withColumn(
        "protected", devices.antivirus_status == PROTECTED_STATUS
    )
    return (
        with_health_columns(devices)
        .groupBy("site_uid")
        .agg(
            count("*").alias("devices"),
            count_if("is_server").alias("servers"),
            count_if("online").alias("online_devices"),
            count_if("reboot_required").alias("reboot_required_devices"),
            count_if("protected").alias("protected_devices"),
            F.sum("no_audit_last_30_days").alias("no_audit_devices"),
            F.sum("offline_last_30_days").alias("offline_devices"),
            F.sum("no_reboot_last_30_days").alias("no_reboot_devices"),
            F.sum(zeroifnull("patches_approved_pending")).alias("patches_pending"),
            avg("patch_status_percentage").alias("mean_patch_percentage"),
        )
    )


def fleet_health_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate device health metrics per pull, by account and OS family.

    A null account or OS family marks a subtotal across that dimension.
    """
    devices = with_os_columns(
        with_health_columns(
            read_device_history(spark, landing).filter("deleted IS NOT TRUE")
        )
    )
    # Pre-aggregate at the finest grain so the grouping sets don't expand every snapshot four times.
    pre_aggregated = devices.groupBy("pulled_at", "account_uid", "os_type").agg(
        count("*").alias("devices"),
        count_if("online").alias("online"),
        F.sum("offline_last_30_days").alias("offline"),
        F.sum("no_reboot_last_30_days").alias("no_reboot"),
        F.sum("patch_status_percentage").alias("percentage_sum"),
        count("patch_status_percentage").alias("percentages"),
    )
    dimension_sets = [["account_uid", "os_type"], ["account_uid"], ["os_type"], []]
    grouping_sets = [["pulled_at", *dimensions] for dimensions in dimension_sets]
    return pre_aggregated.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("devices").alias("devices"),
        (F.sum("online") / F.sum("devices")).alias("online_share"),
        F.sum("offline").alias("offline_devices"),
        F.sum("no_reboot").alias("no_reboot_devices"),
        try_divide(F.sum("percentage_sum"), F.sum("percentages")).alias(
            "mean_patch_percentage"
        ),
    )


def device_custom_field_usage(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the fill rate and values of each custom device field by account.

    Returns one row per account and populated field, using each device's latest snapshot.
    ``top_value`` is the most frequent value, with ties broken by the smallest value.
    """
    # Field 0 is a sentinel set on every device, so account totals are computed in the same pass.
    unpivot_expr = (
        f"posexplode(array('any', {', '.join(CUSTOM_FIELDS)})) AS (field_no, value)"
    )
    fields = read_latest_devices(spark, landing).selectExpr("account_uid", unpivot_expr)
    value_counts = (
        fields.filter(~fields.value.isin(*NULL_PLACEHOLDERS))
        .groupBy(*fields.columns)
        .count()
    )
    usage = value_counts.groupBy("account_uid", "field_no").agg(
        F.sum("count").alias("devices"),
        count("*").alias("distinct_values"),
        min_by("value", struct(-col("count"), "value")).alias("top_value"),
        F.max("count").alias("top_devices"),
    )
    total_devices = F.max("devices").over(Window.partitionBy("account_uid"))
    return usage.select(
        "account_uid",
        "field_no",
        "devices",
        (usage.devices / total_devices).alias("fill_share"),
        "distinct_values",
        "top_value",
        "top_devices",
    ).filter("field_no > 0")


def fleet_churn(spark: SparkSession, landing: str) -> DataFrame:
    """Count each account's added, returned and removed devices between consecutive pulls.

    ``added`` devices appear for the first time, ``returned`` devices appeared earlier but not in
    the previous pull, and ``removed`` devices were in the previous pull but not the current one.
    """
    snapshots = read_landed(spark, landing, "device_snapshots")
    device_window = Window.partitionBy("account_uid", "uid").orderBy("pulled_at")
    counts_by_last_seen = (
        snapshots.select("account_uid", "uid", "pulled_at")
        .distinct()
        .withColumn("seen_before", lag("pulled_at").over(device_window))
        .groupBy("account_uid", "pulled_at", "seen_before")
        .count()
    )
    pulls = counts_by_last_seen.groupBy("account_uid", "pulled_at").agg(
        F.sum("count").alias("devices"),
        expr("sum(IF(seen_before IS NULL, count, 0)) AS added"),
        F.max("seen_before").alias("last_sighting"),
        max_by("count", "seen_before").alias("last_sighted"),
    )
    account_window = Window.partitionBy("account_uid").orderBy("pulled_at")
    in_previous_pull = pulls.last_sighting == lag("pulled_at").over(account_window)
    retained = when(in_previous_pull, pulls.last_sighted).otherwise(0)
    return pulls.select(
        "account_uid",
        "pulled_at",
        "devices",
        "added",
        (pulls.devices - pulls.added - retained).alias("returned"),
        (lag("devices", default=0).over(account_window) - retained).alias("removed"),
    )


def reboot_pending_streaks(
    spark: SparkSession, landing: str, min_pulls: int = 2
) -> DataFrame:
    """Find devices with a pending reboot in at least ``min_pulls`` consecutive snapshots.

    Returns one row per streak. A device missing from a pull doesn't end its streak; ``cleared_at``
    is the pull time of the first snapshot that no longer requires a reboot.
    """
    device_window = Window.partitionBy("uid").orderBy("pulled_at")
    snapshots = read_device_history(spark, landing).withColumns(
        {
            "streak": expr("count_if(reboot_required IS NOT TRUE)").over(device_window),
            "next_pull": lead("pulled_at").over(device_window),
        }
    )
    return (
        snapshots.filter("reboot_required")
        .groupBy("uid", "streak")
        .agg(
            F.min("pulled_at").alias("started_at"),
            F.max("pulled_at").alias("last_pending_at"),
            count("*").alias("pulls"),
            max_by("next_pull", "pulled_at").alias("cleared_at"),
            max_by("site_uid", "pulled_at").alias("site_uid"),
        )
        .filter(col("pulls") >= min_pulls)
        .drop("streak")
    )


def decommission_candidates(spark: SparkSession, landing: str) -> DataFrame:
    """List enrolled devices with no check-in, event or alert for over 30 days.

    A device is enrolled if it is in the account's latest pull and not deleted. Every version of an
    event or alert counts as activity, so the report errs toward keeping a device.
    """
    last_pulls = (
        read_landed(spark, landing, "device_snapshots")
        .groupBy("account_uid")
        .agg(F.max("pulled_at").alias("pulled_at"))
    )
    last_events = (
        flatten_activity(read_landed(spark, landing, "activity_logs"))
        .groupBy(col("device_id").alias("id"))
        .agg(F.max("activity_date").alias("last_sign"))
    )
    last_alerts = (
        flatten_alerts(read_landed(spark, landing, "alert_feed"))
        .groupBy(col("device_uid").alias("uid"))
        .agg(F.max("raised_at").alias("last_sign"))
    )
    offline = with_health_columns(read_active_devices(spark, landing)).filter(
        "offline_last_30_days = 1"
    )
    candidates = skew_join(
        offline, last_pulls, ["account_uid", "pulled_at"], "left_semi"
    )
    is_recent = col("last_sign").isNotNull() & (
        stale_flag("last_sign", "pulled_at") == 0
    )
    for last_activity, join_key in ((last_events, "id"), (last_alerts, "uid")):
        candidates = skew_join(
            candidates, last_activity, [join_key], "left_anti", is_recent
        )
    days_offline = floor(
        micros_between("adjusted_last_seen", "pulled_at") / to_micros(DAY)
    )
    return candidates.select(
        "uid",
        "account_uid",
        "site_uid",
        "hostname",
        "adjusted_last_seen",
        days_offline.alias("days_silent"),
    )
