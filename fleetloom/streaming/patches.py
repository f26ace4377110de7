"""Streaming jobs for patch events. Jobs that deduplicate keep the first copy to arrive."""

from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit

from fleetloom.functions.devices import is_server
from fleetloom.functions.patches import (
    PATCH_FIELD_PATTERNS,
    failure_rate,
    count_outcomes,
)
from fleetloom.functions.times import HOUR, floor_timestamp, to_utc_date
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.runs import compute_outcome_runs
from fleetloom.session import materialize_with_totals
from fleetloom.sinks.tables import PartitionSpec
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.arrivals import compute_listing_digest
from fleetloom.staging.activity import (
    flatten_activity,
    is_within_category_lookback,
    with_details,
)
from fleetloom.staging.devices import read_latest_devices, with_os_columns
from fleetloom.staging.lifecycle import OS_LIFECYCLE, with_eol_date
from fleetloom.streaming.repeats import make_dedup_append_handler, make_dedup_handler
from fleetloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_idempotent,
    merge_idempotent,
)

MIN_FAILURE_STREAK = 3

_DEVICE_FACT_INPUTS = ("device_snapshots", "lifecycle_feeds")


def stream_patch_parse(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flatten and parse patch events as they arrive, using the same logic as the batch job."""
    job = StreamJob("patch_parse", Warehouse(spark, warehouse), pace)
    detail_columns = [
        "device_uid",
        "success",
        "install_start",
        "install_end",
        *PATCH_FIELD_PATTERNS,
    ]
    parsed = _stream_patch_events(job, landing, *detail_columns).select(
        "id", "pulled_at", "activity_date", *detail_columns
    )
    job.run(job.to_files(parsed, "events"))
    return job.read_files("events", parsed)


def stream_patch_failure_notices(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append one notice per failed patch to 'live.patch_failure_notices', for a ticket queue.

    Each notice comes from the first record that reports the failure within the lookback window,
    no matter how late that pull arrives.
    """
    job = StreamJob("patch_failure_notices", Warehouse(spark, warehouse), pace)
    table = job.warehouse.indexed_table("live.patch_failure_notices")
    text_columns = ["kb_id", "hresult", "message_text"]
    failures = (
        _stream_patch_events(job, landing, "success", *text_columns)
        .filter(is_within_category_lookback() & ~col("success"))
        .select(
            "id", "pulled_at", "activity_date", "site_id", "device_id", *text_columns
        )
    )
    return job.maintain(table, failures, make_dedup_append_handler(table, "pulled_at"))


def stream_patch_failures_hourly(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly failure rates per patch in 'live.patch_hours', to halt a bad rollout early.

    Late events are counted by event time. Only the date partitions a batch affects are rewritten.
    """
    job = StreamJob("patch_failures_hourly", Warehouse(spark, warehouse), pace)
    hourly_table = job.warehouse.table(
        "live.patch_hours", PartitionSpec(to_utc_date("hour_start"), follows_key=True)
    )

    def combine_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("events", "succeeded", "failed")]
        rate = failure_rate(F.sum("succeeded"), F.sum("failed"))
        return counts.groupBy("hour_start", "patch_uid").agg(
            *sums, rate.alias("failure_rate")
        )

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        by_hour = batch_df.groupBy(
            floor_timestamp("activity_date", HOUR).alias("hour_start"), "patch_uid"
        )
        batch_counts = by_hour.agg(
            count("*").alias("events"), *count_outcomes(col("success"))
        )
        merge_idempotent(
            hourly_table, batch_counts, batch_id, ["hour_start"], combine_counts
        )

    patches = _stream_on_time_patch_events(job, landing, "patch_uid", "success")
    return job.maintain(
        hourly_table, patches, make_dedup_handler(job, update_hourly_counts)
    )


def stream_patch_enrichment(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each patch event of a known device to 'marts.live_patch_events', with its system.

    ``is_eol`` tells whether the release had ended by the day of the event. The devices' facts are
    kept between batches, and derived again when new device or lifecycle files have landed.
    """
    job = StreamJob("patch_enrichment", Warehouse(spark, warehouse), pace)
    mart = job.warehouse.table("marts.live_patch_events")

    @lru_cache(maxsize=1)
    def load_device_lookup(_listing_digest: int) -> DataFrame:
        devices = with_os_columns(read_latest_devices(spark, landing))
        devices_with_eol = with_eol_date(
            devices.withColumn("is_server", is_server(devices.category)),
            OS_LIFECYCLE.rows(spark, landing),
        )
        device_lookup = devices_with_eol.selectExpr(
            "uid AS device_uid", "site_uid", "os_name", "os_build", "eol_date"
        )
        return broadcast_if_small(device_lookup)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        device_lookup = load_device_lookup(
            compute_listing_digest(spark, landing, _DEVICE_FACT_INPUTS)
        )
        events = batch_df.drop("pulled_at", "device_id")
        is_eol = coalesce(col("eol_date") <= to_utc_date("activity_date"), lit(False))
        enriched = skew_join(events, device_lookup, ["device_uid"]).withColumn(
            "is_eol", is_eol
        )
        append_idempotent(mart, enriched, batch_id)

    patches = _stream_on_time_patch_events(job, landing, "device_uid", "success")
    return job.maintain(mart, patches, make_dedup_handler(job, enrich_batch))


def stream_patch_failure_streaks(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track runs of three or more consecutive patch failures per device in 'live.patch_streaks'.

    Events are ordered by event time, so a late event may extend, close or split a stored streak.
    Events are partitioned by date, and failure runs by the date of the success that closed them, so
    a micro-batch reads only the partitions from its earliest event onward, plus any open runs.
    """
    job = StreamJob("patch_failure_streaks", Warehouse(spark, warehouse), pace)
    events_table = job.warehouse.table(
        "live.patch_streak_events", PartitionSpec(to_utc_date("activity_date"))
    )
    runs_table = job.warehouse.table(
        "live.patch_failure_runs", PartitionSpec(to_utc_date("closed_at"))
    )
    streaks_table = job.warehouse.table(
        "live.patch_streaks", PartitionSpec(to_utc_date("closed_at"))
    )

    def update_streaks(batch_df: DataFrame, batch_id: int) -> None:
        dated_events = batch_df.dropna().withColumn("day", to_utc_date("activity_date"))
        new_events, totals = materialize_with_totals(dated_events, day="min(day)")
        if not totals["day"] and streaks_table.exists():
            return
        start_date = totals["day"] or date.max
        append_idempotent(events_table, new_events.drop("day", "pulled_at"), batch_id)
        if runs_table.exists():
            updated_runs = _recompute_runs(
                runs_table.read_from(start_date),
                events_table.read_from(start_date),
                new_events,
                start_date,
            )
        else:
            updated_runs = _get_failure_runs(events_table.read())
        runs_table.replace_from(start_date, updated_runs)
        streaks_table.replace_from(
            start_date, _filter_long_runs(runs_table.read_from(start_date))
        )

    patches = _stream_on_time_patch_events(job, landing, "success")
    return job.maintain(
        streaks_table, patches, make_dedup_handler(job, update_streaks)
    ).drop("closed_at")


def _get_failure_runs(events: DataFrame) -> DataFrame:
    return compute_outcome_runs(
        events, "device_id", "activity_date", "id", "success"
    ).filter("NOT success")


def _filter_long_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(runs.events >= MIN_FAILURE_STREAK).selectExpr(
        "first_event_id",
        "device_id",
        "started_at",
        "ended_at",
        "events AS failures",
        "closed_at IS NOT NULL AS recovered",
        "closed_at",
    )


def _recompute_runs(
    runs: DataFrame, events: DataFrame, new_events: DataFrame, start_date: date
) -> DataFrame:
    """Recompute failure runs from ``start_date`` onward for devices with new events.

    Runs that began earlier contribute their stored ``pieces``, which avoids rereading older events.
    """
    join_keys = ["device_id"]
    affected_devices = broadcast_if_small(new_events.select(*join_keys).distinct())
    prior_segments = (
        skew_join(runs, affected_devices, join_keys, "left_semi")
        .select(*join_keys, "success", inline("pieces"))
        .filter(to_utc_date("activity_date") < lit(start_date))
    )
    recent_events = skew_join(events, affected_devices, join_keys, "left_semi")
    recomputed_runs = _get_failure_runs(
        recent_events.unionByName(prior_segments, allowMissingColumns=True)
    )
    return skew_join(runs, affected_devices, join_keys, "left_anti").unionByName(
        recomputed_runs
    )


def _stream_patch_events(
    job: StreamJob, landing: str, *detail_columns: str
) -> DataFrame:
    activity = flatten_activity(job.source(landing, "activity_logs"))
    return with_details(activity.filter("category = 'patch'"), *detail_columns)


def _stream_on_time_patch_events(
    job: StreamJob, landing: str, *detail_columns: str
) -> DataFrame:
    events = _stream_patch_events(job, landing, *detail_columns).filter(
        is_within_category_lookback()
    )
    return events.select(
        "id", "pulled_at", "activity_date", "device_id", *detail_columns
    )
