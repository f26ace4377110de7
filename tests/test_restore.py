"""Tests for restoring staging tables from snapshots. Corruption and data loss are simulated."""

import shutil
from pathlib import Path

import pytest

from fleetloom.location import Location
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.plans.restore import restore_staging_tables
from fleetloom.staging.accounts import ACCOUNT, stage_account
from fleetloom.staging.devices import DEVICES
from tests.support.faults import Stopped, failing, files_below, corrupt_files
from tests.support.landing import (
    ASSET_HEADER,
    timestamp_at,
    device,
    make_export,
    make_page,
    rows,
)


def test_corrupt_table_is_restored_from_snapshots_alone_and_staging_resumes(
    spark, landing, warehouse, run
):
    def restore(restore_time) -> list[tuple]:
        options = {"jobs": ["stage_account"], "snapshot_first": False}
        return rows(
            restore_staging_tables(
                spark, "nowhere", warehouse.root.path, restore_time, **options
            )
        )

    pages = [
        make_page({"uid": "a"}),
        make_page({"uid": "a"}),
        make_page({}),
        make_page(None, 1, http_status=500),
    ]
    landing.add(
        "account_pages",
        *pages,
        make_page({"uid": "b"}, pulled_at=timestamp_at(2, milliseconds=500)),
    )
    staged_df = ACCOUNT.run(landing.path, warehouse, warehouse.ledger()).read()
    first_pull_rows = rows(staged_df.filter("uid IS DISTINCT FROM 'b'"))
    table = warehouse.table("staging.account")
    snapshots_dir = f"{warehouse.root.path}/snapshots"
    files_before = files_below(snapshots_dir)
    expected_dtypes = table.read().dtypes

    assert restore(timestamp_at(-1)) == []
    assert warehouse.ledger_entries().filter("message LIKE 'No snapshot%'").count() == 1
    with failing(Location, "create_text", lambda *_: True), pytest.raises(Stopped):
        restore(timestamp_at(0))
    assert rows(table.read(), "uid") == [("b",)]

    corrupt_files(*table.folders(), *Path(table.location.path).glob("versions/[0-9]*"))
    for restore_time in (timestamp_at(0), timestamp_at(2)):
        assert restore(restore_time) == [
            ("stage_account", None, timestamp_at(), 1),
            ("stage_account", "a", timestamp_at(), 2),
        ]
        assert (rows(table.read()), table.read().dtypes) == (
            first_pull_rows,
            expected_dtypes,
        )
    assert files_below(snapshots_dir) == files_before
    run(stage_account)
    assert rows(table.read(), "uid") == [("b",)]


def test_restore_creates_missing_tables_with_staging_schema_and_prefers_landed_devices_on_tie(
    spark, landing, warehouse, run
):
    def restore(day: int, **options) -> list[tuple]:
        jobs = ["stage_devices", "stage_hardware_assets"]
        restored_df = run(
            restore_staging_tables, restore_time=timestamp_at(day), jobs=jobs, **options
        )
        return rows(restored_df, "record_id", "pulled_at")

    landing.add("device_snapshots", device("archived"), device("archived", 7))
    landing.add("device_pages", make_page({"devices": [{"uid": "landed"}]}))
    landing.add("asset_exports", make_export(f"{ASSET_HEADER}\nasset" + "," * 16))
    assert restore(6) == [("asset", timestamp_at()), ("landed", timestamp_at())]
    assert restore(7, snapshot_first=False) == [
        ("archived", timestamp_at(7)),
        ("asset", timestamp_at()),
    ]
    devices_df = warehouse.table(DEVICES.table).read()
    assert devices_df.dtypes == DEVICES.layout(spark).dtypes
    assert rows(devices_df, "page_id", "source_subject") == [(None, "devices")]


def test_catalog_view_of_deleted_table_shows_restored_rows_until_next_refresh(
    spark, landing, warehouse, run
):
    landing.add(
        "account_pages", make_page({"uid": "old"}), make_page({"uid": "new"}, 1)
    )
    run(refresh_warehouse, only="stage_account", publish=True)
    shutil.rmtree(warehouse.table("staging.account").location.path)
    run(
        restore_staging_tables,
        restore_time=timestamp_at(),
        jobs=["stage_account"],
        snapshot_first=False,
    )
    assert rows(spark.table("staging.account"), "uid") == [("old",)]
    run(refresh_warehouse, only="stage_account")
    assert rows(spark.table("staging.account"), "uid") == [("new",)]


def test_restore_rejects_job_without_snapshots(run):
    with pytest.raises(
        ValueError, match="stage_os_lifecycle; choose from stage_account"
    ):
        run(restore_staging_tables, jobs=["stage_os_lifecycle"])
