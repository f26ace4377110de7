"""Tests for the data marts and the warehouse refresh that builds them."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from fleetloom.history.snapshots import backfill_device_snapshots
from fleetloom.marts.devices import mart_devices
from fleetloom.marts.patch_events import mart_patch_events
from fleetloom.marts.sql_file import mart_from_sql_file
from fleetloom.plans.marts import Mart
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.quality.patch_mart import reconcile_patch_mart
from fleetloom.staging.devices import stage_devices
from tests.support.faults import Stopped, failing, files_below
from tests.support.landing import (
    timestamp_at,
    device,
    event,
    feed,
    millis,
    make_page,
    rows,
    epoch_seconds_at,
)


@pytest.fixture(autouse=True)
def small_fleet(landing):
    known_device = {
        "uid": "known",
        "siteUid": "s",
        "operatingSystem": "Microsoft Windows 10 Pro 10.0.1",
    }
    landing.add(
        "device_pages",
        make_page({"devices": [known_device, {"uid": "other", "siteUid": "s"}]}),
    )
    release = {
        "releaseLabel": "10",
        "latest": "10.0.1",
        "lts": False,
        "eol": "2025-10-14",
    }
    landing.add("lifecycle_feeds", feed("windows", [release]))
    installs = [
        {
            "device.uid": "known",
            "patch_activity.success": minutes is not None,
            "patch_activity.patch_install_start": millis(),
            "patch_activity.patch_install_end": minutes and millis(minutes=minutes),
        }
        for minutes in (2, None, 9)
    ]
    landing.add(
        "activity_logs",
        *[event(name, details=install) for name, install in zip("abc", installs)],
    )


def test_device_mart_respects_as_of_date_and_writes_display_column_names(
    warehouse, run
):
    before_eol_df = run(mart_devices, as_of=date(2025, 10, 13))
    assert rows(before_eol_df, "uid", "is_eol") == [("known", False), ("other", True)]
    run(mart_devices, as_of=date(2025, 10, 14))
    assert rows(
        warehouse.table("marts.devices").read(), "UID", "OS EOL Date", "Is EOL"
    ) == [
        ("known", date(2025, 10, 14), True),
        ("other", None, True),
    ]


def test_mart_reads_from_staged_tables(landing, run):
    run(stage_devices)
    landing.add(
        "device_pages", make_page({"devices": [{"uid": "not staged yet"}]}, day=1)
    )
    assert rows(run(mart_devices), "uid") == [("known",), ("other",)]


def test_backfilled_and_superseded_pulls_do_not_duplicate_mart_rows(
    landing, warehouse, run
):
    landing.add("device_snapshots", device("known", -7))
    run(backfill_device_snapshots)
    revised = {
        "releaseLabel": "10",
        "latest": "10.0.1",
        "lts": False,
        "eol": "2028-10-10",
    }
    landing.add("lifecycle_feeds", feed("windows", [revised], day=1))

    def refresh_and_read_mart(**options):
        run(refresh_warehouse, only="mart_devices", **options)
        return rows(warehouse.table("marts.devices").read(), "UID", "OS EOL Date")

    assert refresh_and_read_mart(clock=timestamp_at(1)) == [
        ("known", date(2028, 10, 10)),
        ("other", None),
    ]
    landing.add("device_pages", make_page({"devices": [{"uid": "other"}]}, day=7))
    assert refresh_and_read_mart(clock=timestamp_at(7), newest_only=True) == [
        ("other", None)
    ]
    assert rows(run(backfill_device_snapshots), "pulled_at") == [(timestamp_at(-7),)]


def test_patch_events_fan_out_over_editions_and_sort_by_duration_descending(
    warehouse, run
):
    mart_rows = run(mart_patch_events).collect()
    assert [row.row_id for row in mart_rows] == [4, 5, 6, 7, 8, 9, 1, 2, 3]
    stored_df = warehouse.table("marts.patch_events").read()
    assert set(rows(stored_df, "Activity ID", "Patch Install Time (in minutes)")) == {
        ("a", Decimal(2)),
        ("b", None),
        ("c", Decimal(9)),
    }


def test_reconciles_every_patch_event_against_stored_mart(landing, warehouse, run):
    assert set(rows(run(reconcile_patch_mart).drop("activity_id"))) == {
        ("known", 1, 3, "kept")
    }
    landing.add("device_pages", make_page({"devices": [{"uid": "other"}]}, page_no=1))
    landing.add(
        "activity_logs",
        event("a", 9, {"device.uid": "of a late copy"}, date_s=epoch_seconds_at()),
        event("b", 1, {"device.uid": "other"}),
        event("c", 1, {"device.uid": "Known"}),
        event("d", details='{"device.uid": "known"'),
        event("e", 9, date_s=epoch_seconds_at()),
        event("f", date_s=millis()),
        event("no patch", category="job"),
    )
    assert rows(run(reconcile_patch_mart)) == [
        ("a", "known", 1, 3, "kept"),
        ("b", "other", 2, 0, "no_lifecycle_row"),
        ("c", "Known", 0, 0, "unknown_device"),
        ("d", None, 0, 0, "no_device_uid"),
        ("e", None, 0, 0, "late"),
        ("f", None, 0, 0, "undated"),
    ]
    mart = warehouse.table("marts.patch_events")
    mart.replace(mart.read().limit(1))
    assert rows(run(reconcile_patch_mart).filter("outcome = 'kept'"), "mart_rows") == [
        (1,)
    ]


def test_builds_mart_from_bundled_sql_file(warehouse, run):
    run(mart_from_sql_file, as_of=date(2026, 1, 1))
    stored_df = warehouse.table("marts.client_patch_compliance").read()
    assert rows(stored_df) == [("s", None, 2, 1, 0, 3, 1)]


def test_builds_mart_from_custom_sql_file_and_rejects_ddl(warehouse, run, tmp_path):
    sql_path = tmp_path / "mine.sql"
    sql_path.write_text(
        "SELECT uid, :as_of AS day FROM Staged_Devices WHERE uid RLIKE '^k.{4}';\n"
    )
    run(mart_from_sql_file, sql_file=str(sql_path), name="chosen")
    assert rows(warehouse.table("marts.chosen").read()) == [("known", date(2025, 7, 1))]

    sql_path.write_text("DROP TABLE staged_devices")
    with pytest.raises(ParseException):
        run(mart_from_sql_file, sql_file=str(sql_path), name="chosen")
    assert warehouse.table("marts.chosen").read().count() == 1


def test_refresh_resumes_after_interruption_and_is_idempotent(warehouse, run):
    def is_patch_mart(mart, *_):
        return mart.name == "mart_patch_events"

    with failing(Mart, "run", is_patch_mart), pytest.raises(Stopped):
        run(refresh_warehouse)
    files_after_failure = files_below(warehouse.root.path)

    summary = rows(run(refresh_warehouse))
    files_after_resume = files_below(warehouse.root.path)
    added = {
        name for name, _ in files_after_resume.items() - files_after_failure.items()
    }
    assert all(
        name.startswith(("ledger/", "tables/marts/patch_events/")) for name in added
    )
    assert len(summary) == 11 and {row[2] for row in summary} == {200}
    assert summary[:2] == [
        ("mart_devices", "mart", 200, 2, "Success"),
        ("mart_patch_events", "mart", 200, 9, "Success"),
    ]

    assert rows(run(refresh_warehouse)) == summary
    assert files_below(warehouse.root.path) == files_after_resume
    assert rows(warehouse.ledger_entries().select("run_clock").distinct()) == [
        (timestamp_at(30),)
    ]


def test_refreshes_with_same_clock_ingest_new_pages_and_update_view(
    spark, landing, run
):
    for day in (1, 2, 3):
        landing.add(
            "device_pages",
            make_page({"devices": [{"uid": "old"}, {"uid": f"day {day}"}]}, day),
        )
        run(refresh_warehouse, only="mart_devices", newest_only=True, publish=True)
        assert rows(spark.table("marts.devices"), "UID") == [(f"day {day}",), ("old",)]


def test_newest_only_restricts_marts_to_latest_pull(landing, run):
    landing.add(
        "device_pages",
        make_page({"devices": [{"uid": "other", "siteUid": "s"}]}, day=7),
    )
    assert run(mart_devices).count() == 3
    assert rows(run(mart_devices, newest_only=True), "uid") == [("other",)]
    assert run(mart_patch_events, newest_only=True).isEmpty()
    assert rows(run(mart_from_sql_file, newest_only=True))[0][:3] == ("s", None, 1)


def test_failed_job_blocks_downstream_marts_until_fixed(landing, warehouse, run):
    run(refresh_warehouse, only="mart_devices", clock=timestamp_at(1))
    original_folders = warehouse.table("marts.devices").folders()
    corrupt_file = landing.add("device_pages")
    corrupt_file.write_text("not Parquet")

    def refresh_and_get_statuses():
        summary_df = run(refresh_warehouse, only="mart_devices", clock=timestamp_at(2))
        return dict(rows(summary_df, "job_name", "status_code"))

    assert refresh_and_get_statuses() == {
        "stage_devices": 500,
        "stage_os_lifecycle": 200,
        "mart_devices": 500,
    }
    assert warehouse.table("marts.devices").folders() == original_folders
    corrupt_file.unlink()
    assert set(refresh_and_get_statuses().values()) == {200}


def test_refresh_rejects_unknown_job_and_lists_valid_names(run):
    with pytest.raises(ValueError, match="stage_sites"):
        run(refresh_warehouse, only="stage_coffee")
