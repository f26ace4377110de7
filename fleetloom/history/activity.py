"""Permanent history of activity events.

Overlapping pulls deliver the same event many times. Each delivery changes the event's pull list,
while its large details payload rarely changes, so the two are stored in separate tables, both
partitioned by event date. 'history.activity' has one narrow row per event, which references the
version of the append-only 'history.activity_details' table that holds its current details.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetloom.functions.times import to_utc_date
from fleetloom.operators.dedupe import latest_with_aggregates
from fleetloom.plans.incremental import (
    collect_distinct_pulls,
    merge_new_pulls,
    union_pull_lists,
)
from fleetloom.session import materialize
from fleetloom.sinks.tables import PartitionSpec, Table
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.activity import flatten_activity

_EVENT_COLUMNS = [
    "category",
    "action",
    "device_id",
    "site_id",
    "activity_date",
    "activity_day",
]


def activity_history_merge(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pulls_per_run: int | None = None,
) -> DataFrame:
    """Grow 'history.activity' from overlapping pulls, storing each event once with its details.

    An event is filed under its own day however late it arrives. New events are only added. If one
    comes again, the narrow rows of its folder are rewritten, but its details are written only if
    they have changed. Bloom filters tell which folders those may be, so no others are opened.
    ``stored_activity`` reads the events together with their details.
    """
    events_table, details_table = _get_activity_tables(Warehouse(spark, warehouse))
    history_df = merge_new_pulls(
        landing,
        "activity_logs",
        events_table,
        ["id"],
        _deduplicate_activity_logs,
        _merge_events,
        pulls_per_run,
        finish=partial(_write_event_details, details_table),
    )
    return history_df.selectExpr(
        "id",
        *_EVENT_COLUMNS,
        "array_min(pulls) AS first_pulled_at",
        "pulled_at AS last_pulled_at",
        "bigint(size(pulls)) AS pull_count",
    )


def read_activity_history(warehouse: Warehouse, since: date = date.min) -> DataFrame:
    """Read events dated on or after ``since``, plus undated events, joined with their details."""
    events_df, details_df = (
        table.read_from(since) for table in _get_activity_tables(warehouse)
    )
    joined_df = events_df.join(details_df.drop("activity_day"), ["id", "details_write"])
    return joined_df.drop("details_write", "details_digest")


def _get_activity_tables(warehouse: Warehouse) -> list[Table]:
    partition_spec = PartitionSpec(col("activity_day"))
    return [
        warehouse.indexed_table("history.activity", partition_spec),
        warehouse.table("history.activity_details", partition_spec),
    ]


def _deduplicate_activity_logs(logs: DataFrame) -> DataFrame:
    flattened_df = flatten_activity(logs).withColumn(
        "activity_day", to_utc_date("activity_date")
    )
    events_df = flattened_df.select("id", *_EVENT_COLUMNS, "details", "pulled_at")
    pulls = collect_distinct_pulls(events_df.pulled_at)
    return latest_with_aggregates(
        events_df, ["id"], ["pulled_at"], pulls=pulls
    ).withColumns(
        {
            "details_digest": xxhash64("activity_day", "details"),
            "details_write": lit(None).cast("int"),
        }
    )


def _merge_events(events: DataFrame) -> DataFrame:
    """Keep each event's latest record, reusing ``details_write`` if day and details are unchanged."""
    details_ref = when(
        isnotnull("details_write"), struct("details_write", "details_digest")
    )
    merged_df = latest_with_aggregates(
        events,
        ["id"],
        ["pulled_at"],
        pulls=union_pull_lists("pulls"),
        stored=F.max(details_ref),
    )
    reused_version = expr(
        "IF(stored.details_digest = details_digest, stored.details_write, NULL)"
    )
    return merged_df.withColumn("details_write", reused_version).drop("stored")


def _write_event_details(details: Table, events: DataFrame) -> DataFrame:
    """Append new or changed details and return the narrow event rows that reference them.

    If the job fails before those rows are committed, the appended details are orphaned: no event
    references or reads them.
    """
    is_new = isnull("details_write")
    fill_values = {"details_write": details.version() + 1}
    events = materialize(events.withColumn("details", when(is_new, events.details)))
    new_details_df = events.filter(is_new).select(
        "id", "activity_day", "details_write", "details"
    )
    details.append(new_details_df.fillna(fill_values))
    return events.drop("details").fillna(fill_values)
