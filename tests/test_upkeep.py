"""Compacting and purging the archives, and keeping the current fleet published."""

import os
from functools import partial
from pathlib import Path

import pytest

from fleetloom.history.archives import (
    RECORD_KEYS,
    get_archive_table,
    compact_stored_tables,
    update_archive,
)
from fleetloom.history.purge import PURGE_LOG_TABLE, purge_offboarded_devices
from fleetloom.marts.current_fleet import PUBLISHED_NAME, publish_current_fleet
from fleetloom.session import run_concurrently
from fleetloom.sinks.retention import describe_storage_usage, list_stale_copies
from fleetloom.sinks.tables import Table
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from tests.support.compare import describe_first_difference, compute_expected_rows
from tests.support.faults import Stopped, failing, files_below
from tests.support.landing import alert, timestamp_at, device, event, make_page, rows


def land_fleet_with_removed_devices(landing) -> None:
    records = [
        device("edge", 1, id=1),
        device("lost", 0.5, id=2),
        device("kept", 31, id=3),
    ]
    landing.add(
        "device_snapshots",
        *records,
        device("gone", id=4),
        device("gone", 31, id=4, deleted=True),
    )
    events = [
        event("moved", 1, device_id=3),
        event("moved", 2, {"device.uid": "gone"}, device_id=3),
    ]
    landing.add(
        "activity_logs", *events, event("by id", device_id=2), *[event("stays")] * 2
    )
    landing.add(
        "alert_feed",
        alert("goes", alert_source_info={"device_uid": "lost"}),
        alert("stays"),
    )


def test_compacted_archives_hold_the_landed_rows_in_one_file_a_month(
    spark, awkward, warehouse
):
    months = compact_stored_tables(spark, awkward, warehouse.root.path).collect()
    assert all(1 == row.files_after <= row.pulls <= row.files_before for row in months)
    for source in RECORD_KEYS:
        stored = get_archive_table(warehouse, source).read()
        landed = read_landed(spark, awkward, source)
        assert stored.exceptAll(landed).isEmpty()
        assert (
            sum(row.row_count for row in months if row.source == source)
            == landed.count()
        )
    stored = files_below(f"{warehouse.root.path}/tables")
    compact_stored_tables(spark, awkward, warehouse.root.path)
    assert files_below(f"{warehouse.root.path}/tables") == stored


def test_an_archive_takes_each_landed_row_once_whatever_happens(landing, warehouse):
    def stored() -> list[tuple]:
        table = update_archive(
            landing.path, warehouse, warehouse.ledger(), "activity_logs"
        )
        return [name for (name,) in rows(table.read(), "id")]

    first = landing.add("activity_logs", event("a"), event("b", 40))
    with failing(Table, "append", lambda table, *_: table.exists()), pytest.raises(
        Stopped
    ):
        stored()
    landing.add("activity_logs", event("a"))
    assert stored() == ["a", "a", "b"]
    first.unlink()
    landing.add("activity_logs", event("a"), event("b", 40), event("retried", 40))
    assert stored() == ["a", "a", "b", "retried"]


def test_a_purge_leaves_no_trace_in_any_file(spark, landing, warehouse, run):
    land_fleet_with_removed_devices(landing)
    counts = (
        run(purge_offboarded_devices).filter("source = 'activity_logs'").drop("source")
    )
    assert rows(counts) == [
        (timestamp_at(0), 3, 1, 2),
        (timestamp_at(1), 1, 1, 0),
        (timestamp_at(2), 1, 1, 0),
    ]
    left = {
        "activity_logs": ["stays"] * 2,
        "alert_feed": ["stays"],
        "device_snapshots": ["edge", "kept"],
    }
    for source, key in RECORD_KEYS.items():
        files = Path(get_archive_table(warehouse, source).location.path).rglob("part-*")
        assert rows(spark.read.parquet(*map(str, files)), key) == list(
            zip(left[source])
        )
    stored = files_below(f"{warehouse.root.path}/tables")
    run(purge_offboarded_devices)
    assert files_below(f"{warehouse.root.path}/tables") == stored


def test_a_stopped_purge_is_finished_and_logged_once(landing, warehouse, run):
    land_fleet_with_removed_devices(landing)
    with failing(Table, "delete", lambda *_: True), pytest.raises(Stopped):
        run(purge_offboarded_devices)
    assert get_archive_table(warehouse, "activity_logs").read().count() == 5
    landing.add("activity_logs", event("later", 3))
    run(purge_offboarded_devices)
    assert rows(
        warehouse.table(PURGE_LOG_TABLE).read(),
        "uid",
        "reason",
        "source",
        "rows_removed",
    ) == [
        ("gone", "deleted", "activity_logs", 2),
        ("gone", "deleted", "device_snapshots", 2),
        *[("lost", "unlisted", source, 1) for source in RECORD_KEYS],
    ]
    assert (
        not warehouse.ledger_entries()
        .filter("message LIKE '%still to be removed'")
        .isEmpty()
    )


def test_purged_rows_stay_out_when_their_files_are_touched_or_they_come_again(
    landing, warehouse, run
):
    land_fleet_with_removed_devices(landing)
    run(purge_offboarded_devices)
    log = rows(warehouse.table(PURGE_LOG_TABLE).read())
    for file in Path(landing.path).rglob("part-*"):
        os.utime(file, (0, 0))
    landing.add("activity_logs", event("moved", 9, device_id=3))
    landing.add("alert_feed", alert("goes", 9))
    run(compact_stored_tables)
    archives = [get_archive_table(warehouse, source).read() for source in RECORD_KEYS]
    assert list(map(rows, archives, RECORD_KEYS.values())) == [
        [("stays",)] * 2,
        [("stays",)],
        [("edge",), ("kept",)],
    ]
    counts = run(purge_offboarded_devices).toArrow()
    assert (
        describe_first_difference(
            counts, compute_expected_rows("purge_offboarded_devices", landing.path)
        )
        == ""
    )
    assert rows(warehouse.table(PURGE_LOG_TABLE).read()) == log
    assert warehouse.ledger_entries().filter("status_code != 200").isEmpty()


def test_a_purge_fails_while_an_earlier_calls_file_holds_its_rows_but_a_device_may_return(
    landing, warehouse, run
):
    landing.add("device_snapshots", device("gone", deleted=True), device("kept"))
    table = update_archive(
        landing.path, warehouse, warehouse.ledger(), "device_snapshots"
    )
    run(purge_offboarded_devices)
    [copy] = list_stale_copies(table)
    [(job_name, message)] = rows(
        warehouse.ledger_entries().filter("status_code = 500"), "job_name", "message"
    )
    assert job_name == "archive_device_snapshots"
    assert f"{copy.files} files, {copy.bytes} bytes. 1 purged rows" in message

    landing.add("device_snapshots", device("gone", deleted=True), device("gone", 7))
    update_archive(landing.path, warehouse, warehouse.ledger(), "device_snapshots")
    assert rows(table.read(), "uid", "pulled_at") == [
        ("gone", timestamp_at(7)),
        ("kept", timestamp_at(0)),
    ]


def test_five_separate_calls_give_fresh_results_and_report_old_copies(
    spark, landing, tmp_path
):
    tables = {
        compact_stored_tables: "archive.device_snapshots",
        purge_offboarded_devices: "archive.device_snapshots",
        publish_current_fleet: PUBLISHED_NAME,
    }

    def call(job):
        return job(spark, landing.path, str(tmp_path / job.__name__))

    for day in range(5):
        fleet = [device(f"pc {n}", day, id=n, deleted=n == day) for n in range(day, 9)]
        landing.add("device_snapshots", *fleet)
        months, *results = run_concurrently(
            spark, *[partial(call, job) for job in tables]
        )
    assert rows(months, "row_count", "files_before", "files_after") == [(35, 5, 5)]
    for job, result in zip(list(tables)[1:], results):
        assert (
            describe_first_difference(
                result.toArrow(), compute_expected_rows(job.__name__, landing.path)
            )
            == ""
        )
    for job, table in tables.items():
        warehouse = Warehouse(spark, str(tmp_path / job.__name__))
        told = [message for (message,) in rows(warehouse.ledger_entries(), "message")]
        assert describe_storage_usage(list_stale_copies(warehouse.table(table))) in told


@pytest.mark.parametrize(
    ("corrected", "in_place", "shown"),
    [({"devices": [{"uid": "x"}]}, False, "x"), ('{"devices": [', True, "archived")],
)
def test_the_current_fleet_follows_a_corrected_page(
    landing, run, corrected, in_place, shown
):
    landing.add("device_snapshots", device("archived"))
    first = landing.add(
        "device_pages", make_page({"devices": [{"uid": "x"}, {"uid": "y"}]})
    )
    assert rows(run(publish_current_fleet), "uid") == [("x",), ("y",)]
    second = landing.add("device_pages", make_page(corrected))
    first.unlink()
    if in_place:
        second.rename(first)
    assert rows(run(publish_current_fleet), "uid") == [(shown,)]


def test_the_current_fleet_follows_complete_listings_only(
    spark, landing, warehouse, run
):
    def listing(account: str, *names: str, more: str | None = None) -> dict:
        devices = [{"uid": name.lower(), "siteName": name} for name in names]
        return make_page(
            {"pageDetails": {"nextPageUrl": more}, "devices": devices},
            2,
            account_uid=account,
        )

    archived = [("cut", 0), ("cut", 1), ("tie", 2)]
    landing.add(
        "device_snapshots",
        *[device(f"{day}", day, account_uid=one) for one, day in archived],
    )
    landing.add(
        "device_pages", listing("tie", "a", "A"), listing("cut", "b", more="page/1")
    )
    columns = ["account_uid", "uid", "site_name", "is_stale"]
    shown = rows(run(publish_current_fleet, view="fleet_now"), *columns)
    assert shown == [("cut", "1", None, True), ("tie", "a", "A", False)]
    published = warehouse.table(PUBLISHED_NAME)
    assert published.version() == 3 and len(published.location.names("write-*")) == 1
    assert rows(warehouse.table("quarantine.device_listings").read()) == [
        ("cut", timestamp_at(2), "cut_short")
    ]

    stored = files_below(warehouse.root.path)
    run(publish_current_fleet)
    assert files_below(warehouse.root.path) == stored
    landing.add(
        "device_snapshots",
        device("3", 3, account_uid="cut"),
        device("old", account_uid="tie"),
    )
    with failing(
        Table, "replace", lambda table, *_: table.location == published.location
    ):
        with pytest.raises(Stopped):
            run(publish_current_fleet, view="fleet_now")
    assert rows(spark.table("fleet_now"), *columns) == shown
    run(publish_current_fleet, view="fleet_now")
    assert rows(spark.table("fleet_now"), *columns) == [
        ("cut", "3", None, False),
        shown[1],
    ]
