"""Streaming jobs over all categories of the activity log.

Lateness is measured against each row's pull time rather than an event-time watermark. A single
future-dated event would advance such a watermark and cause Spark to drop valid rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.activity import (
    flatten_activity,
    is_within_category_lookback,
    with_activity_date,
)
from fleetloom.streaming.repeats import make_dedup_append_handler
from fleetloom.streaming.runner import AVAILABLE_NOW, Pace, StreamJob, merge_idempotent


def stream_activity_dedup(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each event to 'live.activity' once, from the first pull that delivers it on time.

    If files do not land in the order of their pulls, the first is the one that landed first.
    """
    job = StreamJob("activity_dedup", Warehouse(spark, warehouse), pace)
    table = job.warehouse.indexed_table("live.activity")
    events = (
        flatten_activity(job.source(landing, "activity_logs"))
        .filter(is_within_category_lookback())
        .select(
            "id",
            "pulled_at",
            "category",
            "action",
            "device_id",
            "site_id",
            "activity_date",
        )
    )
    return job.maintain(table, events, make_dedup_append_handler(table))


def stream_late_activity(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count on-time, late and undated rows per pull and category.

    Staging skips late and undated rows, so they are also written in full to a side output for recovery.
    """
    job = StreamJob("late_activity", Warehouse(spark, warehouse), pace)
    table = job.warehouse.table("live.activity_lateness")
    group_keys = ["pulled_at", "category"]
    count_columns = ["on_time_rows", "late_rows", "undated_rows"]
    logs = with_activity_date(job.source(landing, "activity_logs"))
    events = logs.withColumn("on_time", is_within_category_lookback())
    metrics = events.selectExpr(
        *group_keys,
        "bigint(on_time IS TRUE) AS on_time_rows",
        "bigint(on_time IS FALSE) AS late_rows",
        "bigint(on_time IS NULL) AS undated_rows",
        "IF(on_time, NULL, activity_date) AS oldest_late_at",
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in count_columns]
        return df.groupBy(*group_keys).agg(
            *sums, F.min("oldest_late_at").alias("oldest_late_at")
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_idempotent(table, batch, batch_id, group_keys, aggregate_metrics)

    side_output = job.to_files(events.filter("on_time IS NOT TRUE"), "missed")
    return job.maintain(table, metrics, merge_batch, side_output)
