"""Tests that streaming results match batch results regardless of batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from fleetloom.catalog import JOBS
from fleetloom.sinks.keyed import KeyedTable
from fleetloom.sinks.tables import Table
from fleetloom.streaming import alerts as alert_streams
from fleetloom.streaming.activity import stream_activity_dedup, stream_late_activity
from fleetloom.streaming.alerts import stream_open_alerts
from fleetloom.streaming.devices import stream_device_latest, stream_device_pages
from fleetloom.streaming.patches import (
    stream_patch_enrichment,
    stream_patch_failure_notices,
    stream_patch_failure_streaks,
    stream_patch_failures_hourly,
)
from fleetloom.streaming.runner import Pace
from tests.support.awkward import EdgeCaseGenerator, land_edge_case_rows
from tests.support.compare import describe_first_difference, compute_expected_rows
from tests.support.faults import failing, files_below, rows_below, corrupt_files
from tests.support.landing import (
    alert,
    timestamp_at,
    device,
    event,
    make_page,
    rows,
    epoch_seconds_at,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each stream's source table, and whether its files must arrive in pulled_at order.
STREAMS = {
    "stream_activity_dedup": ("activity_logs", True),
    "stream_patch_enrichment": ("activity_logs", True),
    "stream_patch_failure_notices": ("activity_logs", True),
    "stream_patch_failure_streaks": ("activity_logs", True),
    "stream_patch_failures_hourly": ("activity_logs", True),
    "stream_late_activity": ("activity_logs", False),
    "stream_patch_parse": ("activity_logs", False),
    "stream_device_latest": ("device_snapshots", False),
    "stream_device_pages": ("device_pages", False),
    "stream_open_alerts": ("alert_feed", False),
}


def make_patch_attempt(
    event_id: str, minute: int, success: bool, pulled: float = 0
) -> dict:
    return event(
        event_id,
        pulled,
        {"patch_activity.success": success},
        date_s=epoch_seconds_at(minutes=minute),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_batches_and_restarts_do_not_change_the_result(landing, run, name):
    table, requires_order = STREAMS[name]
    land_edge_case_rows(
        landing, sorted({"device_snapshots", "lifecycle_feeds"} - {table})
    )
    source_rows = getattr(EdgeCaseGenerator(6), table)()
    if requires_order:
        source_rows.sort(key=lambda row: row["pulled_at"])
    batch_size = len(source_rows) // 3
    landing.add(table, *source_rows[:batch_size])
    run(JOBS[name])
    landing.add(table, *source_rows[batch_size : 2 * batch_size])
    landing.add(table, *source_rows[2 * batch_size :])
    result_df = run(JOBS[name], pace=ONE_FILE_PER_BATCH)
    assert (
        describe_first_difference(
            result_df.toArrow(), compute_expected_rows(name, landing.path)
        )
        == ""
    )


@pytest.mark.parametrize("name", ["stream_patch_parse", "stream_open_alerts"])
def test_stream_is_empty_without_source_files(landing, run, name):
    [placeholder] = Path(landing.path, f"{STREAMS[name][0]}.parquet").iterdir()
    placeholder.unlink()
    assert run(JOBS[name]).isEmpty()


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="alert_feed"):
        stream_open_alerts(spark, str(tmp_path))


def test_running_stream_ingests_new_events_and_devices(spark, landing, warehouse, run):
    table = warehouse.table("marts.live_patch_events")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run, stream_patch_enrichment, pace=Pace(interval="1 second")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for day in range(2):
                landing.add("device_snapshots", device(f"pc {day}", day))
                landing.add(
                    "activity_logs",
                    event(f"day {day}", day, {"device.uid": f"pc {day}"}),
                )
                # The first call may return after a file listing that began before this file landed.
                query.processAllAvailable()
                query.processAllAvailable()
                assert table.read().count() == day + 1
        finally:
            query.stop()
    assert future.result().count() == 2


def test_events_are_counted_exactly_once_on_failure_before_or_after_write(
    landing, warehouse, run
):
    landing.add(
        "activity_logs",
        make_patch_attempt("a", 1, False),
        make_patch_attempt("b", 2, True),
    )
    with failing(Table, "merge", lambda *_: True, OSError), pytest.raises(
        StreamingQueryException
    ):
        run(stream_patch_failures_hourly)
    landing.add(
        "activity_logs",
        make_patch_attempt("a", 1, False, pulled=1),
        make_patch_attempt("c", 3, False, pulled=1),
    )
    assert rows(run(stream_patch_failures_hourly), "events", "failed") == [(3, 2)]

    # Delete the last batch's commit file to force a replay, as after a crash just before commit.
    for commit_file in Path(warehouse.root.path, "checkpoints").glob("*/*/commits/*1*"):
        commit_file.unlink()
    assert rows(run(stream_patch_failures_hourly), "events", "failed") == [(3, 2)]
    landing.add("activity_logs", make_patch_attempt("c", 3, False, pulled=2))
    assert rows(run(stream_patch_failures_hourly), "events", "failed") == [(3, 2)]


def test_late_success_splits_stored_failure_streak(landing, run):
    columns = ["first_event_id", "failures", "recovered"]
    recovered_streak = [
        make_patch_attempt(f"a{minute}", minute, minute == 3) for minute in range(4)
    ]
    failures = [
        make_patch_attempt(f"b{minute}", minute, False) for minute in range(10, 80, 10)
    ]
    landing.add("activity_logs", *recovered_streak, *failures)
    assert rows(run(stream_patch_failure_streaks), *columns) == [
        ("a0", 3, True),
        ("b10", 7, False),
    ]
    landing.add("activity_logs", make_patch_attempt("delayed", 35, True, pulled=2))
    assert rows(run(stream_patch_failure_streaks), *columns) == [
        ("a0", 3, True),
        ("b10", 3, True),
        ("b40", 4, False),
    ]


def test_fully_resolved_group_is_deleted_and_not_restored_by_stale_record(landing, run):
    landing.add(
        "alert_feed", alert("a", 1, priority="High"), alert("b", 1, priority="Low")
    )
    assert rows(run(stream_open_alerts), "priority") == [("High",), ("Low",)]
    landing.add("alert_feed", alert("a", 1, priority="High", feed="resolved"))
    landing.add("alert_feed", alert("a", 0, priority="High"))
    assert rows(run(stream_open_alerts, pace=ONE_FILE_PER_BATCH), "priority") == [
        ("Low",)
    ]


def test_late_and_undated_rows_are_stored_unchanged(spark, landing, warehouse, run):
    late = event("late", 9, "{}", date_s=epoch_seconds_at(6) - 1)
    undated = event("undated", date_s=10**12)
    landing.add(
        "activity_logs", event("edge", 9, date_s=epoch_seconds_at(6)), late, undated
    )
    run(stream_late_activity)
    missed_df = spark.read.parquet(
        f"{warehouse.root.path}/streams/late_activity/missed"
    )
    assert rows(missed_df, "id", "date_s", "details") == [
        ("late", epoch_seconds_at(6) - 1, "{}"),
        ("undated", 10**12, None),
    ]


def test_device_pages_are_partitioned_by_date_or_quarantined(
    spark, landing, warehouse, run
):
    landing.add(
        "device_pages",
        make_page({"devices": [{"uid": "a"}]}, day=30),
        make_page('{"devices": ['),
    )
    run(stream_device_pages)
    output_dir = Path(warehouse.root.path, "streams/device_pages")
    assert (output_dir / "devices/year=2025/month=7/day=1").is_dir()
    assert rows(spark.read.parquet(str(output_dir / "quarantine")), "verdict") == [
        ("bad_json",)
    ]


def test_duplicates_are_dropped_regardless_of_lateness(landing, run):
    for day in (0, 2, 400):
        landing.add("activity_logs", event("a", day))
    assert rows(run(stream_activity_dedup, pace=ONE_FILE_PER_BATCH), "pulled_at") == [
        (timestamp_at(0),)
    ]


def test_failure_emits_one_notice_even_if_updated_or_late(landing, run):
    original_attempt = make_patch_attempt("changed", 0, False)
    landing.add(
        "activity_logs",
        original_attempt,
        make_patch_attempt("recent", 30 * 24 * 60, False, pulled=30),
    )
    landing.add(
        "activity_logs",
        {**original_attempt, "pulled_at": timestamp_at(1), "device_id": 2},
    )
    landing.add("activity_logs", make_patch_attempt("delayed", 0, False))
    notices_df = run(stream_patch_failure_notices, pace=ONE_FILE_PER_BATCH)
    assert rows(notices_df, "id", "device_id") == [
        ("changed", 1),
        ("delayed", 1),
        ("recent", 1),
    ]


def test_long_streak_extends_and_splits_without_reading_old_partitions(
    landing, warehouse, run
):
    def make_attempt_on_day(day: float, success: bool, pulled: float) -> dict:
        return make_patch_attempt(f"day {day}", round(day * 24 * 60), success, pulled)

    landing.add(
        "activity_logs",
        *[make_attempt_on_day(day, day == 0, day) for day in (0, 1, 1.5, 2, 9)],
    )
    run(stream_patch_failure_streaks)
    for partition_dir in warehouse.table("live.patch_streak_events").folders():
        if "=2025-06-0" in partition_dir:
            next(Path(partition_dir).glob("part-*")).write_text(
                "made unreadable by the test"
            )
    new_attempts = [
        make_attempt_on_day(day, day == 8, pulled=11) for day in (8, 10, 11)
    ]
    landing.add("activity_logs", *new_attempts)
    assert rows(run(stream_patch_failure_streaks).drop("device_id")) == [
        ("day 1", timestamp_at(1), timestamp_at(2), 3, True),
        ("day 9", timestamp_at(9), timestamp_at(11), 3, False),
    ]


def test_deduplicates_without_state_store_or_reading_unrelated_batches(
    landing, warehouse, run
):
    for day in range(4):
        event_ids = [f"event {n}" for n in range(50 * day, 50 * day + 60)]
        landing.add("activity_logs", *[event(event_id, day) for event_id in event_ids])
    assert run(stream_activity_dedup, pace=ONE_FILE_PER_BATCH).count() == 210
    assert not list(Path(warehouse.root.path, "checkpoints").glob("*/*/state"))

    table = warehouse.table("live.activity")
    corrupt_files(*table.folders()[-3:-1])
    landing.add("activity_logs", event("event 0", 400), event("new", 400))
    run(stream_activity_dedup)
    assert rows(warehouse.spark.read.parquet(table.folders()[-1]), "id") == [("new",)]


def test_events_counted_but_not_marked_seen_are_not_double_counted(landing, run):
    landing.add("activity_logs", make_patch_attempt("a", 1, False))
    with failing(Table, "append", lambda *_: True, OSError), pytest.raises(
        StreamingQueryException
    ):
        run(stream_patch_failures_hourly)
    landing.add(
        "activity_logs",
        make_patch_attempt("a", 1, False, pulled=1),
        make_patch_attempt("b", 2, True, pulled=1),
    )
    assert rows(run(stream_patch_failures_hourly), "events", "failed") == [(2, 1)]


def test_device_batch_writes_only_changed_rows_regardless_of_fleet_size(
    landing, warehouse, run
):
    landing.add("device_snapshots", *[device(f"pc {n}") for n in range(20_000)])
    run(stream_device_latest)
    table = warehouse.table("live.devices")
    files_before = files_below(table.location.path)
    landing.add(
        "device_snapshots", *[device(f"pc {n}", 1) for n in range(0, 20_000, 100)]
    )
    run(stream_device_latest)
    assert rows(table.read().groupBy("pulled_at").count()) == [
        (timestamp_at(0), 19_800),
        (timestamp_at(1), 200),
    ]
    assert files_before.items() <= files_below(table.location.path).items()
    assert rows_below(table.location.path) == 20_200


def test_alert_batch_writes_only_affected_alerts_and_groups_even_when_retried(
    landing, warehouse, run
):
    def make_site_alert(number: int, site: int, day: int = 0, **fields) -> dict:
        return alert(
            f"alert {number}", day, alert_source_info={"site_uid": f"{site}"}, **fields
        )

    landing.add("alert_feed", *[make_site_alert(n, n // 10) for n in range(1000)])
    run(stream_open_alerts)
    resolved_alerts = [
        make_site_alert(number, 2, 1, feed="resolved") for number in (20, 5000)
    ]
    landing.add("alert_feed", make_site_alert(0, 1, 1), *resolved_alerts)
    with failing(
        KeyedTable, "upsert", lambda _, __, keys, *___: "alert_uid" in keys, OSError
    ):
        with pytest.raises(StreamingQueryException):
            run(stream_open_alerts)
    changed_df = run(stream_open_alerts).filter("open_alerts != 10")
    assert rows(changed_df, "site_uid", "open_alerts") == [
        ("0", 9),
        ("1", 11),
        ("2", 9),
    ]
    table_paths = [
        warehouse.table(f"live.{name}").location.path
        for name in ("alerts", "open_alerts")
    ]
    # The moved alert is written twice: a delete for its old site and an insert for its new one.
    assert list(map(rows_below, table_paths)) == [1000 + 3, 100 + 3]


def test_alert_moving_between_sites_is_open_at_one_site_at_a_time(
    landing, warehouse, run
):
    def make_site_alert(alert_uid: str, site: str | None, day: int, **fields) -> dict:
        return alert(alert_uid, day, alert_source_info={"site_uid": site}, **fields)

    landing.add(
        "alert_feed", *[make_site_alert(f"old {n}", "busy", 0) for n in range(2000)]
    )
    for day, site in enumerate([None, "north", None, "south"], start=1):
        landing.add("alert_feed", make_site_alert("wanderer", site, day))
    other_sites_filter = "site_uid IS DISTINCT FROM 'busy'"
    counts_df = run(stream_open_alerts, pace=ONE_FILE_PER_BATCH).filter(
        other_sites_filter
    )
    assert rows(counts_df, "site_uid", "open_alerts", "oldest_raised_at") == [
        ("south", 1, timestamp_at(4))
    ]
    landing.add("alert_feed", make_site_alert("wanderer", "west", 5, feed="resolved"))
    assert rows(run(stream_open_alerts), "site_uid", "open_alerts") == [("busy", 2000)]
    assert warehouse.table("live.alerts").read().filter(other_sites_filter).isEmpty()


def test_large_site_is_scanned_only_when_group_loses_its_oldest_alert(landing, run):
    def make_timestamped_alert(number: int, day: int, **fields) -> dict:
        return alert(
            f"alert {number}",
            day,
            timestamp_ms=1000 * epoch_seconds_at(minutes=number),
            **fields,
        )

    def run_and_collect_counts() -> list[tuple]:
        oldest_expr = "unix_seconds(oldest_raised_at)"
        return rows(
            run(stream_open_alerts).selectExpr(
                "open_alerts", "muted_alerts", oldest_expr
            )
        )

    landing.add(
        "alert_feed", *[make_timestamped_alert(number, 1) for number in range(2000)]
    )
    run_and_collect_counts()
    with patch.object(
        alert_streams, "_staying", wraps=alert_streams._staying
    ) as site_scan_spy:
        landing.add(
            "alert_feed",
            make_timestamped_alert(0, 2, muted=True),
            make_timestamped_alert(1, 2, feed="resolved"),
        )
        assert (run_and_collect_counts(), site_scan_spy.call_count) == (
            [(1999, 1, epoch_seconds_at())],
            0,
        )
        landing.add(
            "alert_feed",
            make_timestamped_alert(0, 3, feed="resolved"),
            make_timestamped_alert(5000, 3),
        )
        assert (run_and_collect_counts(), site_scan_spy.call_count) == (
            [(1999, 0, epoch_seconds_at(minutes=2))],
            1,
        )


def test_incremental_counts_match_full_recompute_after_every_batch(landing, run):
    rng = Random(3)
    for day in (1, 2, 5, 3, 6):
        alert_records = [
            alert(
                f"alert {number}",
                day,
                feed=rng.choice(["open", "open", "resolved"]),
                priority=rng.choice(["High", "nan", None]),
                muted=rng.choice([True, False, None]),
                timestamp_ms=rng.choice(
                    [None, *[1000 * epoch_seconds_at(minutes=n) for n in range(6)]]
                ),
                alert_source_info={"site_uid": rng.choice([None, *"abcdefg"])},
            )
            for number in rng.sample(range(80), 30)
        ]
        landing.add("alert_feed", *alert_records)
        counts = run(stream_open_alerts).toArrow()
        assert (
            describe_first_difference(
                counts, compute_expected_rows("stream_open_alerts", landing.path)
            )
            == ""
        )
