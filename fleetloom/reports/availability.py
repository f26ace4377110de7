"""Device availability derived from offline alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    timestamp_millis,
    trunc,
    try_divide,
    unix_date,
    unix_millis,
)

from fleetloom.functions.alerts import OFFLINE_CLASS
from fleetloom.functions.times import DEFAULT_CLOCK, MILLIS_PER_DAY, to_utc, to_utc_date
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.running import with_running_aggregates
from fleetloom.staging.alerts import read_latest_alerts
from fleetloom.staging.devices import read_device_history


def site_availability(
    spark: SparkSession, landing: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the fraction of monitored device time with no open offline alert, by site and month.

    A device in a pull is monitored at its site until the account's next pull, capped at ``clock``.
    Overlapping alerts count once. To avoid a range join between outages and monitoring periods,
    downtime is the difference in a device's cumulative downtime between a period's start and end.
    """
    events = _monitoring_boundaries(spark, landing, clock).unionByName(
        _outage_transitions(spark, landing), True
    )
    open_counts = with_running_aggregates(
        events, "uid", ["at"], {"open_alerts": col("change")}
    )
    state_change = expr("int(open_alerts > 0) - int(open_alerts - change > 0)")
    timeline = open_counts.withColumn("turn", state_change).filter(
        "turn != 0 OR sign IS NOT NULL"
    )
    event_ms = unix_millis("at").cast("decimal(20, 0)")
    sign = col("sign")
    running_totals = with_running_aggregates(
        timeline,
        "uid",
        ["at"],
        {"is_down": col("turn"), "since": event_ms * timeline.turn},
    )
    return (
        running_totals.filter(sign.isNotNull())
        .groupBy("site_uid", "month")
        .agg(
            count_distinct("uid").alias("devices"),
            F.sum(sign * event_ms).cast("long").alias("watched_ms"),
            F.sum(sign * (event_ms * col("is_down") - col("since")))
            .cast("long")
            .alias("down_ms"),
        )
        .withColumn("availability", 1 - try_divide("down_ms", "watched_ms"))
    )


def _monitoring_boundaries(
    spark: SparkSession, landing: str, clock: datetime
) -> DataFrame:
    """Split monitoring periods by month and return their start (``sign`` -1) and end (1) events."""
    snapshots = read_device_history(spark, landing)
    cutoff = lit(to_utc(clock))
    pull_keys = ["account_uid", "pulled_at"]
    next_pull = lead("pulled_at").over(
        Window.partitionBy("account_uid").orderBy("pulled_at")
    )
    pulls = (
        snapshots.select(*pull_keys)
        .distinct()
        .withColumn("until", least(next_pull, cutoff))
    )
    first_month, last_month = (
        trunc(to_utc_date(name), "month") for name in ("pulled_at", "until")
    )
    month_offset = explode(
        sequence(lit(0), months_between(last_month, first_month).cast("int"))
    )
    periods = broadcast_if_small(
        pulls.filter("pulled_at < until")
        .withColumn("later", month_offset)
        .withColumn("month", add_months(first_month, col("later")))
        .withColumn("start", greatest("pulled_at", _start_of_day(col("month"))))
        .withColumn("until", least("until", _start_of_day(add_months("month", 1))))
        .filter("start < until")
    )
    return skew_join(
        snapshots.filter("deleted IS NOT TRUE"), periods, pull_keys
    ).selectExpr(
        "uid", "site_uid", "month", "stack(2, -1, start, 1, until) AS (sign, at)"
    )


def _outage_transitions(spark: SparkSession, landing: str) -> DataFrame:
    """Return an event each time an offline alert is raised (``change`` 1) or resolved (-1)."""
    alerts = read_latest_alerts(spark, landing, "alert_class")
    return (
        alerts.filter(alerts.alert_class == OFFLINE_CLASS)
        .filter("IF(resolved, resolved_on > raised_at, true)")
        .selectExpr(
            "device_uid AS uid",
            "stack(2, 1, raised_at, -1, IF(resolved, resolved_on, NULL)) AS (change, at)",
        )
        .dropna()
    )


def _start_of_day(day: Column) -> Column:
    return timestamp_millis(unix_date(day).cast("long") * MILLIS_PER_DAY)
