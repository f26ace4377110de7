"""Activity log reports: search, automation jobs, technician time and volume anomalies."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    lit,
    lower,
    sqrt,
    trunc,
    unix_date,
    unix_seconds,
    zeroifnull,
)

from fleetloom.functions.times import to_utc, to_utc_date
from fleetloom.operators.dedupe import drop_superseded
from fleetloom.operators.numbering import add_row_numbers
from fleetloom.operators.sessions import sessionize
from fleetloom.sources.landing import read_landed
from fleetloom.staging.activity import flatten_activity, read_latest_events

# Maps each lowercase job status to its count column.
JOB_OUTCOMES = {
    "success": "succeeded",
    "warning": "warned",
    "failed": "failed",
    "expired": "expired",
}


def activity_log_search(
    spark: SparkSession,
    landing: str,
    since: datetime | None = datetime(2025, 5, 1, tzinfo=UTC),
    until: datetime | None = datetime(2025, 7, 1, tzinfo=UTC),
    order: str = "desc",
    entities: Sequence[str] | None = ("device",),
    categories: Sequence[str] | None = ("job", "remote", "device"),
    actions: Sequence[str] | None = (
        "deployment",
        "rerun",
        "shell",
        "file_transfer",
        "move",
    ),
    site_ids: Sequence[int] | None = None,
    user_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the events in ``[since, until)`` that match all filters, numbered by ``seq``.

    Pass None to disable a filter. ``order`` is 'desc' for newest first, or 'asc'. The defaults
    audit two months of manual changes to devices.
    """
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be 'asc' or 'desc', not {order!r}")
    event_time = col("activity_date")
    allowed = {
        "entity": entities and [entity.lower() for entity in entities],
        "category": categories,
        "action": actions,
        "site_id": site_ids,
        "user_id": user_ids,
    }
    filters = [
        col(name).isin(*values)
        for name, values in allowed.items()
        if values is not None
    ]
    if since:
        filters += [
            event_time.isNotNull(),
            col("date_s") >= ceil(to_utc(since).timestamp()),
        ]
    if until:
        filters += [
            event_time.isNotNull(),
            col("date_s") < ceil(to_utc(until).timestamp()),
        ]
    events = flatten_activity(read_landed(spark, landing, "activity_logs"))
    matches = drop_superseded(
        events.filter(reduce(and_, filters, lit(True))), events, "id", "pulled_at"
    )
    sort_key = (
        event_time.desc_nulls_last() if order == "desc" else event_time.asc_nulls_last()
    )
    numbered = add_row_numbers(
        matches.drop("pulled_at", "date_s", "details"), [sort_key, "id"], "seq"
    )
    return numbered.selectExpr("id", "seq", "* EXCEPT (id, seq)")


def job_run_outcomes(spark: SparkSession, landing: str) -> DataFrame:
    """Count the outcomes of each automation job by week, Monday to Sunday.

    Unknown and missing statuses count as ``other``, so the outcomes add up to ``runs``.
    """
    runs = read_latest_events(spark, landing, "job", "job_name", "job_status")
    status = lower(coalesce("job_status", lit("")))
    return (
        runs.filter("activity_date IS NOT NULL")
        .groupBy(
            "job_name", trunc(to_utc_date("activity_date"), "week").alias("week_start")
        )
        .agg(
            F.count("*").alias("runs"),
            count_distinct("device_id").alias("devices"),
            *[
                count_if(status == value).alias(column)
                for value, column in JOB_OUTCOMES.items()
            ],
            count_if(~status.isin(*JOB_OUTCOMES)).alias("other"),
            count_if("has_std_err").alias("with_std_err"),
        )
    )


def technician_time_by_site(
    spark: SparkSession, landing: str, pause: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Estimate technician time per client site by sessionizing remote activity.

    A session is one technician's events at one site with no inactivity gap longer than ``pause``.
    """
    events = read_latest_events(spark, landing, "remote").select(
        "site_id", "user_id", "activity_date"
    )
    sessions = sessionize(
        events.dropna(), ["site_id", "user_id"], "activity_date", pause
    )
    duration_seconds = unix_seconds("ended_at") - unix_seconds("started_at")
    return sessions.groupBy("site_id").agg(
        count_distinct("user_id").alias("technicians"),
        F.count("*").alias("sittings"),
        F.sum("events").alias("events"),
        F.sum(duration_seconds).alias("total_seconds"),
        F.max(duration_seconds).alias("longest_seconds"),
    )


def activity_volume_spikes(
    spark: SparkSession,
    landing: str,
    baseline_days: int = 14,
    deviations: int = 3,
    min_events: int = 10,
) -> DataFrame:
    """Flag the days on which a site's event count spikes above its rolling baseline.

    The baseline covers the preceding calendar days, counting days without events as 0. A spike has
    at least ``min_events`` and exceeds the baseline mean by more than ``deviations`` standard
    deviations. A site's days are included only once it has a full baseline window.
    """
    daily = (
        read_latest_events(spark, landing)
        .select("site_id", to_utc_date("activity_date").alias("day"))
        .dropna()
        .groupBy("site_id", "day")
        .agg(F.count("*").alias("events"))
    )
    site_window = Window.partitionBy("site_id").orderBy(unix_date("day"))
    baseline_window = site_window.rangeBetween(-baseline_days, -1)
    count = col("events").cast("decimal(13,0)")
    daily = daily.withColumns(
        {
            "age": datediff("day", F.min("day").over(site_window)),
            "total": zeroifnull(F.sum(count).over(baseline_window)),
            "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
        }
    )
    # Rearrange count > mean + k * stddev to use only integer arithmetic, so ties compare exactly.
    excess = baseline_days * count - daily.total
    scaled_var = baseline_days * daily.squares - daily.total * daily.total
    is_spike = (
        (count >= min_events)
        & (excess > 0)
        & (excess * excess > deviations**2 * scaled_var)
    )
    return daily.filter(daily.age >= baseline_days).select(
        "site_id",
        "day",
        "events",
        (daily.total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_var) / baseline_days).alias("baseline_sd"),
        is_spike.alias("is_spike"),
    )
