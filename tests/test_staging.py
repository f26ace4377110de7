"""Tests for staging job outputs. All passwords and malformed payloads are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetloom.history.snapshots import backfill_device_snapshots
from fleetloom.location import Location
from fleetloom.sinks.snapshots import LINEAGE_COLUMNS, SnapshotStore
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.accounts import stage_account
from fleetloom.staging.activity import stage_job_activity, stage_patch_activity
from fleetloom.staging.alerts import stage_alerts
from fleetloom.staging.assets import HARDWARE_ASSETS, stage_hardware_assets
from fleetloom.staging.devices import stage_devices
from fleetloom.staging.lifecycle import stage_os_lifecycle
from fleetloom.staging.sites import stage_sites
from fleetloom.staging.variables import stage_variables
from tests.support.compare import describe_first_difference, compute_expected_rows
from tests.support.faults import Stopped, failing, files_below
from tests.support.landing import (
    ASSET_HEADER,
    alert,
    timestamp_at,
    device,
    event,
    make_export,
    feed,
    millis,
    make_page,
    rows,
    epoch_seconds_at,
)


def test_pulls_are_snapshotted_and_table_holds_latest_pull(landing, warehouse, run):
    failed_page = make_page("<html>", 2, http_status=502)
    landing.add(
        "account_pages",
        make_page({"name": "old"}),
        make_page({"name": "new"}, 1.5),
        failed_page,
    )
    assert rows(run(stage_account), "name") == [("new",), ("old",)]

    account_df = warehouse.table("staging.account").read()
    assert rows(account_df, "name", *LINEAGE_COLUMNS) == [
        ("new", "rmm", "account", "api", "2025-06-02 12:00:00")
    ]
    snapshots_dir = Path(warehouse.root.path, "snapshots")
    assert sorted(
        str(path.relative_to(snapshots_dir))
        for path in snapshots_dir.glob("rmm/*/*/*/*/*/*")
    ) == [
        "rmm/account/api/2025/06/01/api_2025_06_01_000000_rmm_account.parquet",
        "rmm/account/api/2025/06/02/api_2025_06_02_120000_rmm_account.parquet",
    ]
    quarantine_df = warehouse.table("quarantine.account").read()
    assert rows(quarantine_df, "verdict", "body") == [("http_error", "<html>")]
    assert rows(warehouse.ledger_entries(), "step", "status_code", "row_count") == [
        ("publish_snapshots", 200, 2),
        ("quarantine", 200, 1),
        ("replace_table", 200, 1),
        ("transform", 200, 2),
    ]


def test_table_holds_later_of_two_pulls_in_same_second(landing, warehouse, run):
    later_page = make_page({"name": "later"}, pulled_at=timestamp_at(milliseconds=1))
    landing.add("account_pages", make_page({"name": "earlier"}), later_page)
    assert run(stage_account).count() == 2
    assert rows(warehouse.table("staging.account").read(), "name") == [("later",)]


def test_incremental_run_stages_only_new_pulls(landing, warehouse, run):
    landing.add("account_pages", make_page({"name": "newest"}, 5), make_page("{", 6))
    run(stage_account)
    files_before = files_below(f"{warehouse.root.path}/snapshots/rmm")
    landing.add("account_pages", make_page({"name": "straggler"}, 1))

    assert rows(run(stage_account), "name") == [("newest",), ("straggler",)]
    assert (
        files_before.items()
        < files_below(f"{warehouse.root.path}/snapshots/rmm").items()
    )
    assert rows(warehouse.table("staging.account").read(), "name") == [("newest",)]
    assert warehouse.table("quarantine.account").read().count() == 1


def test_pull_is_restaged_on_late_data_but_not_on_file_expiry(landing, warehouse, run):
    early_file = landing.add("account_pages", make_page({"name": "early"}))
    run(stage_account)
    landing.add("account_pages", make_page({"name": "late"}, account_uid="slow firm"))
    assert rows(run(stage_account), "name") == [("early",), ("late",)]
    early_file.unlink()
    assert rows(run(stage_account), "name") == [("early",), ("late",)]
    assert warehouse.table("staging.account").read().count() == 2


@pytest.mark.parametrize("in_place", [False, True])
def test_retry_replacing_failed_page_is_staged(landing, run, in_place):
    valid_page = make_page({"name": "good"})
    failed_page = make_page(None, http_status=502)
    original_file = landing.add("account_pages", valid_page, failed_page)
    run(stage_account)
    retry_file = landing.add(
        "account_pages",
        valid_page,
        failed_page | {"http_status": 200, "body": '{"name":"retry"}'},
    )
    original_file.unlink()
    if in_place:
        retry_file.rename(original_file)
    assert rows(run(stage_account), "name") == [("good",), ("retry",)]


def test_rows_from_expired_files_are_retained_when_late_files_arrive(
    landing, warehouse, run
):
    for name in "abc":
        landed_file = landing.add("alert_feed", alert(name, context={name: 1}))
        staged_df = run(stage_alerts)
        landed_file.unlink()
    assert rows(staged_df, "alert_uid") == [("a",), ("b",), ("c",)]
    alerts_df = warehouse.table("staging.alerts").read()
    assert rows(alerts_df, "alert_uid", "alert_context_a") == [
        ("a", "1"),
        ("b", None),
        ("c", None),
    ]


def test_rerun_with_unchanged_input_skips_landing_reads_and_staging_writes(
    landing, warehouse, run
):
    landed_file = landing.add(
        "account_pages", make_page({"name": "a"}), make_page({"name": "b"}, 1)
    )
    run(stage_account)
    folders = [
        f"{warehouse.root.path}/{subdir}"
        for subdir in ("snapshots/rmm", "tables/staging")
    ]
    files_before = list(map(files_below, folders))
    file_stat = landed_file.stat()
    landed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(landed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert rows(run(stage_account), "name") == [("a",), ("b",)]
    assert list(map(files_below, folders)) == files_before


def test_backfill_does_not_affect_staged_device_pages(landing, run):
    landing.add("device_pages", make_page({"devices": [{"uid": "a"}, {"uid": "b"}]}))
    run(stage_devices)
    landing.add("device_snapshots", device("a"), device("b"))
    run(backfill_device_snapshots)
    landing.add("device_pages", make_page({"devices": [{"uid": "late"}]}, page_no=1))
    assert rows(run(stage_devices), "uid", "item_no") == [
        ("a", 0),
        ("b", 1),
        ("late", 0),
    ]


def test_changed_parameters_trigger_restaging(landing, warehouse, run):
    landing.add(
        "activity_logs",
        event("recent", 20),
        event("old", 21, date_s=epoch_seconds_at()),
    )

    def stage_and_get_ids(job, **options) -> list[list[tuple]]:
        result_df = run(job, category="patch", **options)
        return [
            rows(result_df, "id"),
            rows(warehouse.table("staging.patch_activity").read(), "id"),
        ]

    expected_default = [[("recent",)], [("recent",)]]
    expected_30_days = [[("old",), ("recent",)], [("old",)]]
    assert stage_and_get_ids(stage_patch_activity) == expected_default
    assert stage_and_get_ids(stage_patch_activity, lookback_days=30) == expected_30_days
    assert stage_and_get_ids(stage_job_activity, lookback_days=30) == expected_30_days
    assert "job_name" in warehouse.table("staging.patch_activity").read().columns
    assert stage_and_get_ids(stage_patch_activity) == expected_default


@pytest.mark.parametrize(
    "fault",
    [
        (Warehouse, "quarantine", lambda *_: True),
        (SnapshotStore, "publish", lambda *_: True),
        (
            Location,
            "create_text",
            lambda file, _: "staging/account/versions" in file.path,
        ),
    ],
    ids=["quarantine", "publish", "commit"],
)
def test_failed_step_preserves_table_and_next_run_recovers(
    landing, warehouse, run, fault
):
    landing.add("account_pages", make_page({"name": "old"}))
    run(stage_account)
    landing.add("account_pages", make_page({"name": "new"}, 1))
    with failing(*fault, OSError), pytest.raises(OSError):
        run(stage_account)
    assert rows(warehouse.table("staging.account").read(), "name") == [("old",)]
    run(stage_account)
    assert rows(warehouse.table("staging.account").read(), "name") == [("new",)]


def test_run_interrupted_before_snapshot_publish_reruns_without_duplicates(
    landing, warehouse, run
):
    landing.add("account_pages", make_page({"name": "a"}), make_page("{"))
    with failing(SnapshotStore, "publish", lambda *_: True), pytest.raises(Stopped):
        run(stage_account)
    assert rows(run(stage_account), "name") == [("a",)]
    assert warehouse.table("quarantine.account").read().count() == 1


def test_failed_read_preserves_existing_table(spark, landing, warehouse, run, tmp_path):
    landing.add("account_pages", make_page({"name": "kept"}))
    run(stage_account)
    with pytest.raises(AnalysisException):
        stage_account(spark, str(tmp_path / "nowhere"), warehouse.root.path)
    assert rows(warehouse.table("staging.account").read(), "name") == [("kept",)]
    assert rows(warehouse.ledger_entries().filter("status_code = 500"), "step") == [
        ("transform",)
    ]


def test_plaintext_passwords_are_never_stored(spark, landing, warehouse, run):
    valid_page = make_page(
        {"sites": [{"uid": "s", "proxySettings": {"password": "hunter-made-up"}}]}
    )
    landing.add("site_pages", valid_page, make_page(valid_page["body"][:-3]))
    assert rows(run(stage_sites), "proxy_password") == [("*****",)]
    files = Path(warehouse.root.path).rglob("part-*.parquet")
    file_contents = [str(spark.read.parquet(str(path)).collect()) for path in files]
    assert sum("*****" in content for content in file_contents) == 3
    assert not any("hunter" in content for content in file_contents)


def test_skipped_variable_listings_are_reported(landing, warehouse, run):
    listing = {"variables": [{"name": "Ring"}]}
    landing.add("account_pages", make_page({"uid": "firm"}))
    landing.add(
        "site_pages",
        make_page({"sites": [{"uid": "good", "name": "Good"}, {"uid": "half"}]}),
    )
    variable_pages = [
        make_page(listing, site_uid=site) for site in (None, "good", "half", "stranger")
    ]
    landing.add(
        "variable_pages",
        *variable_pages,
        make_page(None, page_no=1, site_uid="half", http_status=500),
    )

    assert rows(run(stage_variables), "scope", "site_uid", "site_name") == [
        ("account", "firm", "[ACCOUNT]"),
        ("site", "good", "Good"),
    ]
    assert rows(
        warehouse.table("quarantine.variables").read(), "site_uid", "reason"
    ) == [
        ("half", "unreadable_page"),
        ("stranger", "no_owner"),
    ]


def test_staged_devices_match_reference_sql(spark, awkward):
    staged_df = stage_devices(spark, awkward)
    expected = compute_expected_rows("paged_devices", awkward)
    common_columns = [
        name for name in staged_df.columns if name in expected.column_names
    ]
    assert len(common_columns) > 30
    assert (
        describe_first_difference(
            staged_df.select(common_columns).toArrow(), expected.select(common_columns)
        )
        == ""
    )


def test_all_device_fields_are_staged(landing, run):
    record = {
        "a64Bit": True,
        "intIpAddress": "10.0.0.1",
        "domain": "null",
        "udf": {"udf10": "Europe/Oslo", "udf29": "", "udf30": "last"},
        "patchManagement": {"patchesNotApproved": 4},
    }
    landing.add("device_pages", make_page({"devices": [record]}))
    columns = [
        "a_64_bit",
        "int_ip_address",
        "domain",
        "local_timezone",
        "udf29",
        "udf30",
    ]
    assert rows(run(stage_devices), *columns, "patches_not_approved") == [
        (True, "10.0.0.1", None, "Europe/Oslo", None, "last", 4)
    ]


def test_malformed_details_are_quarantined_without_dropping_row(
    landing, warehouse, run
):
    events = [
        event("ok", details={"device.uid": "d"}),
        event("cut", details='{"device.uid":"d"'),
    ]
    landing.add("activity_logs", *events, *events, event("bare"))
    staged_df = run(stage_patch_activity)
    assert rows(staged_df, "id", "device_uid") == [
        ("bare", None),
        ("cut", None),
        ("ok", "d"),
    ]
    assert rows(warehouse.table("quarantine.patch_activity").read()) == [
        ("cut", timestamp_at(), '{"device.uid":"d"')
    ]


def test_category_and_lookback_are_configurable(landing, warehouse, run):
    landing.add(
        "activity_logs",
        event("edge", 9, category="remote", date_s=epoch_seconds_at(2)),
        event("late", 9, category="remote", date_s=epoch_seconds_at(2) - 1),
        event("other", 9, category="job"),
    )
    assert rows(run(stage_job_activity, category="remote", lookback_days=7), "id") == [
        ("edge",)
    ]
    assert not warehouse.table("staging.job_activity").exists()


def test_stored_alerts_have_a_column_per_context_key(landing, warehouse, run):
    context = {
        "@class": "x",
        "sensorID": 7,
        "freeSpace": 2,
        "lastTriggered": millis(),
        "a": "nan",
    }
    landing.add(
        "alert_feed", alert("a", context=context), alert("b", context={"A": [1]})
    )
    run(stage_alerts)
    alerts_df = warehouse.table("staging.alerts").read()
    names = ["class", "sensor_id", "free_space", "last_triggered", "a"]
    columns = [f"alert_context_{name}" for name in names]
    assert {
        name for name in alerts_df.columns if name.startswith("alert_context")
    } == set(columns)
    assert rows(alerts_df, *columns) == [
        (None, None, None, None, "[1]"),
        ("x", "7", 2.0, timestamp_at(), None),
    ]


def test_all_context_keys_are_flattened_without_data_loss(landing, warehouse, run):
    edge_case_context = {
        "@class": "x",
        "class": "v",
        "free_space": 77,
        "Percentage": 88,
        "lastTriggered": "then",
    }
    wide_context = {f"key{n}": n for n in range(300)}
    landing.add(
        "alert_feed",
        alert("odd", context=edge_case_context),
        alert("many", context=wide_context),
    )
    run(stage_alerts)
    alerts_by_uid = {
        row.alert_uid: row.asDict()
        for row in warehouse.table("staging.alerts").read().collect()
    }
    assert {
        key: int(alerts_by_uid["many"][f"alert_context_{key}"]) for key in wide_context
    } == wide_context
    names = ["class", "free_space", "percentage", "last_triggered"]
    assert [alerts_by_uid["odd"][f"alert_context_{name}"] for name in names] == [
        "x",
        77.0,
        88.0,
        None,
    ]
    assert alerts_by_uid["odd"]["other_context"] == {
        "class": "v",
        "lastTriggered": "then",
    }


def test_product_with_malformed_feed_retains_releases_while_other_product_updates(
    landing, warehouse, run
):
    def make_releases(build: str) -> list[dict]:
        return [{"cycle": "1", "releaseLabel": "1 (E)", "latest": build}]

    landing.add(
        "lifecycle_feeds",
        feed("windows", make_releases("a")),
        feed("windows-server", make_releases("s")),
    )
    run(stage_os_lifecycle)
    landing.add(
        "lifecycle_feeds",
        feed("windows", make_releases("b"), 1),
        feed("windows-server", "[{", 1),
    )
    assert set(rows(run(stage_os_lifecycle), "os_build")) == {("b",)}
    assert set(rows(warehouse.table("staging.os_lifecycle").read(), "os_build")) == {
        ("b",),
        ("s",),
    }
    assert (
        warehouse.ledger_entries().filter("message LIKE '%unreadable; kept%'").count()
        == 1
    )


def test_lts_server_release_expands_to_six_rows_retained_after_malformed_feed(
    landing, warehouse, run
):
    release = {"cycle": "2019", "lts": True}
    landing.add("lifecycle_feeds", feed("windows-server", [release]))
    expected = [
        (f"2019-{edition}{lts_suffix}", bool(lts_suffix))
        for edition in "esw"
        for lts_suffix in ("", "-ltsc")
    ]
    assert rows(run(stage_os_lifecycle), "cycle", "os_is_lts") == expected

    landing.add("lifecycle_feeds", feed("windows-server", '[{"cycle": "20', day=1))
    assert run(stage_os_lifecycle).isEmpty()
    assert (
        rows(warehouse.table("staging.os_lifecycle").read(), "cycle", "os_is_lts")
        == expected
    )


def test_bad_asset_records_and_files_are_quarantined(landing, warehouse, run):
    valid_record = 'a1,"Slate 15.6""",C:\\' + "," * 14 + '"two\r\nlines"'
    csv_text = f"{chr(0xFEFF)}{ASSET_HEADER}\r\n{valid_record}\r\n\r\nshort,one\r\n"
    landing.add("asset_exports", make_export(csv_text), make_export("id,Name\n1,x"))

    assert rows(run(stage_hardware_assets), "id", "name", "client", "notes") == [
        ("a1", 'Slate 15.6"', "C:\\", "two\r\nlines")
    ]
    assert rows(
        warehouse.table("quarantine.hardware_assets").read(), "problem", "record"
    ) == [
        ("wrong_field_count", "short,one"),
        ("wrong_header", "1,x"),
        ("wrong_header", "id,Name"),
    ]
    assert rows(warehouse.table("staging.hardware_assets").read(), "id") == [("a1",)]
    assert rows(HARDWARE_ASSETS.stored(landing.path, warehouse), "uid") == [("a1",)]
