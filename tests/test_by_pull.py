"""Tests for staging a backlog of pulls with a single shuffle."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetloom.history.snapshots import backfill_device_snapshots
from fleetloom.operators.by_pull import deduplicate_by_pull
from fleetloom.operators.dedupe import drop_copies
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.sinks import snapshots
from fleetloom.staging.activity import stage_patch_activity
from fleetloom.staging.alerts import stage_alerts
from tests.support.faults import rows_below
from tests.support.landing import alert, timestamp_at, device, event, rows
from tests.test_plans import explain_all_plans, explain_plan

KEYS = ["id", "pulled_at"]


@pytest.mark.parametrize(
    ("job", "feed", "record"),
    [
        (stage_patch_activity, "activity_logs", event),
        (stage_alerts, "alert_feed", alert),
        (backfill_device_snapshots, "device_snapshots", device),
    ],
)
def test_staging_backlog_shuffles_once_and_limits_file_count(
    spark, landing, warehouse, run, job, feed, record
):
    landing.add(
        feed, *[record(f"{n % 20}", day) for n in range(30) for day in range(8)]
    )
    with patch.object(
        snapshots, "write_counted", wraps=snapshots.write_counted
    ) as write_spy:
        plans = explain_all_plans(spark, lambda: run(job)) + explain_plan(
            write_spy.call_args.args[0]
        )
    assert len(re.findall("Exchange shufflepartitionid", plans)) == 1
    assert not re.search("REBALANCE|WindowGroupLimit .* Partial", plans)
    snapshot_path = f"{warehouse.root.path}/snapshots/rmm"
    assert rows_below(snapshot_path) == 160
    assert len(list(Path(snapshot_path).rglob("part-*"))) <= 10


@pytest.mark.parametrize("kept", ["true", "pulled_at IS NULL", "false"])
def test_matches_drop_copies_for_null_keys_duplicates_and_empty_input(spark, kept):
    times = [
        None,
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(1),
        timestamp_at(-30_000),
    ]
    records = [
        (name, time, None) for name in (None, "", "a", "a") for time in times
    ] * 2
    df = spark.createDataFrame(
        records, "id string, pulled_at timestamp, note string"
    ).filter(kept)
    actual_df = deduplicate_by_pull(df, KEYS)
    expected_df = drop_copies(df, KEYS)
    assert (actual_df.schema, rows(actual_df)) == (
        expected_df.schema,
        rows(expected_df),
    )


def test_large_pull_and_duplicate_keys_do_not_skew_partitions(spark):
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS id",
        "timestamp_seconds(IF(id % 3 < 2, 7, id % 50)) AS pulled_at",
    )
    repartition = type(df).repartitionById
    with patch.object(
        type(df), "repartitionById", autospec=True, side_effect=repartition
    ) as spy:
        deduplicated_df = deduplicate_by_pull(df, KEYS)
    partition_counts_df = (
        repartition(*spy.call_args.args).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [count for (count,) in rows(partition_counts_df, "count")]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 1.1 * 90_000 / 12
    assert sum(partition_sizes) == deduplicated_df.count() == 60_001


def test_patch_mart_can_be_refreshed_alone_from_backlog(landing, run):
    landing.add("activity_logs", event("a"), event("b", 1), event("b", 1))
    summary_df = run(refresh_warehouse, only="mart_patch_events")
    assert rows(summary_df, "status_code") == [(200,)] * 4
