"""Tests that incremental loads produce the same rows regardless of pull order or batching."""

from itertools import count
from pathlib import Path

import pytest

from fleetloom.history.activity import activity_history_merge, read_activity_history
from fleetloom.history.alerts import alert_context_wide, alert_state_upsert
from fleetloom.history.devices import device_change_history, device_pull_upsert
from fleetloom.history.sites import guarded_site_replace
from fleetloom.history.snapshots import (
    backfill_device_snapshots,
    snapshot_export_formats,
    unarchived_device_records,
)
from fleetloom.location import Location
from fleetloom.sinks.tables import Table
from fleetloom.sources.landing import read_landed
from fleetloom.staging.devices import flatten_devices
from tests.support.awkward import EdgeCaseGenerator, to_camel_case_keys
from tests.support.compare import describe_first_difference, compute_expected_rows
from tests.support.faults import (
    Stopped,
    failing,
    files_below,
    rows_below,
    corrupt_files,
)
from tests.support.landing import (
    alert,
    timestamp_at,
    device,
    event,
    make_page,
    rows,
    epoch_seconds_at,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (activity_history_merge, "activity_logs"),
        (alert_state_upsert, "alert_feed"),
        (device_change_history, "device_snapshots"),
    ],
)
def test_handles_out_of_order_partial_and_duplicate_pulls(
    landing, warehouse, run, job, table
):
    records = getattr(EdgeCaseGenerator(4), table)()
    late_pulls = sorted({row["pulled_at"] for row in records})[1::3]
    on_time_records = [
        row for row in records[40:] if row["pulled_at"] not in late_pulls
    ]
    landing.add(table, *on_time_records)
    run(job)
    landing.add(
        table,
        *records[:40],
        *[row for row in records[40:] if row["pulled_at"] in late_pulls],
    )
    expected = compute_expected_rows(job.__name__, landing.path)
    assert (
        describe_first_difference(run(job, pulls_per_run=99).toArrow(), expected) == ""
    )

    files_before = files_below(warehouse.root.path)
    run(job)
    assert files_below(warehouse.root.path) == files_before
    landing.add(table, *on_time_records)
    assert (
        describe_first_difference(run(job, pulls_per_run=99).toArrow(), expected) == ""
    )


def test_new_pulls_close_and_add_versions_without_rewriting_closed_partitions(
    landing, warehouse, run
):
    hostnames = ["a", "b", "b", "c", "c", "a"]
    records = [device("pc", day, hostname=name) for day, name in enumerate(hostnames)]
    landing.add("device_snapshots", *records[:4])
    run(device_change_history)
    table = warehouse.table("history.device_versions")
    closed_partitions = {folder for folder in table.folders() if "=2025" in folder}

    landing.add("device_snapshots", *records[4:])
    assert rows(
        run(device_change_history), "version_no", "hostname", "pulls", "valid_to"
    ) == [
        (1, "a", 1, timestamp_at(1)),
        (2, "b", 2, timestamp_at(3)),
        (3, "c", 2, timestamp_at(5)),
        (4, "a", 1, None),
    ]
    assert len(closed_partitions) == 2 and closed_partitions < set(table.folders())


def test_version_rebuild_fails_when_archived_pulls_have_expired(
    landing, warehouse, run
):
    expiring_file = landing.add("device_snapshots", device("a", 7))
    run(device_change_history)
    expiring_file.unlink()
    landing.add("device_snapshots", device("a", 0))
    with pytest.raises(ValueError, match="expired"):
        run(device_change_history)
    assert rows(warehouse.table("history.device_versions").read(), "valid_from") == [
        (timestamp_at(7),)
    ]


def test_activity_history_resumes_and_partitions_late_events_by_event_date(
    landing, warehouse, run
):
    duplicates = [
        event("again", day, {"copy": day}, date_s=epoch_seconds_at())
        for day in (0, 1, 2)
    ]
    landing.add(
        "activity_logs", *duplicates, event("late", 2, date_s=epoch_seconds_at(-40))
    )
    merge_counter = count(1)
    with failing(Table, "merge", lambda *_: next(merge_counter) == 2), pytest.raises(
        Stopped
    ):
        run(activity_history_merge, pulls_per_run=1)
    table = warehouse.table("history.activity")
    assert rows(table.read(), "id", "pulls") == [
        ("again", [timestamp_at(0), timestamp_at(1)])
    ]

    run(activity_history_merge, pulls_per_run=1)
    assert rows(read_activity_history(warehouse), "id", "pulls", "details") == [
        ("again", [timestamp_at(0), timestamp_at(1), timestamp_at(2)], '{"copy": 2}'),
        ("late", [timestamp_at(2)], None),
    ]
    partitions = {Path(folder).name for folder in table.folders()}
    assert partitions == {"filed_on=2025-04-22", "filed_on=2025-06-01"}


def test_merge_reads_only_partitions_with_matching_events(landing, warehouse, run):
    events = [event(f"{day}/{n}", day) for day in range(6) for n in range(40)]
    landing.add("activity_logs", *events)
    run(activity_history_merge)
    table = warehouse.table("history.activity")
    corrupt_files(
        *[
            folder
            for folder in table.folders()
            if folder[-5:] in ("06-02", "06-03", "06-04")
        ]
    )
    landing.add(
        "activity_logs", event("0/7", 9), *[event(f"9/{n}", 9) for n in range(40)]
    )
    run(activity_history_merge)
    moved_df = table.read_from(timestamp_at(9).date()).filter("size(pulls) > 1")
    assert rows(moved_df, "id", "pulls") == [
        ("0/7", [timestamp_at(0), timestamp_at(9)])
    ]


def test_details_are_written_only_when_they_change(landing, warehouse, run):
    def ingest_pull(day: int, edited_value: int, moved_event_day: int) -> None:
        landing.add(
            "activity_logs",
            event("same", day, {"n": 0}, date_s=epoch_seconds_at()),
            event("edited", day, {"n": edited_value}, date_s=epoch_seconds_at()),
            event("moved", day, {"n": 0}, date_s=epoch_seconds_at(moved_event_day)),
        )
        run(activity_history_merge)

    details_table = warehouse.table("history.activity_details")
    ingest_pull(0, edited_value=0, moved_event_day=-40)
    files_before = files_below(details_table.location.path)
    ingest_pull(1, edited_value=1, moved_event_day=0)
    assert files_before.items() <= files_below(details_table.location.path).items()
    assert rows(details_table.read().filter("details_write = 2"), "id") == [
        ("edited",),
        ("moved",),
    ]
    for history_df in (
        read_activity_history(warehouse),
        read_activity_history(warehouse, since=timestamp_at(0).date()),
    ):
        assert rows(history_df, "id", "details") == [
            ("edited", '{"n": 1}'),
            ("moved", '{"n": 0}'),
            ("same", '{"n": 0}'),
        ]


def test_details_from_uncommitted_merge_are_not_visible(landing, warehouse, run):
    landing.add("activity_logs", event("a", 0, {"n": 0}, date_s=epoch_seconds_at()))
    run(activity_history_merge)
    landing.add(
        "activity_logs",
        event("a", 1, {"n": 1}, date_s=epoch_seconds_at()),
        event("b", 1),
    )
    with failing(
        Location, "create_text", lambda file, _: "/activity/versions/" in file.path
    ):
        with pytest.raises(Stopped):
            run(activity_history_merge)
    assert warehouse.table("history.activity_details").version() == 2
    assert rows(read_activity_history(warehouse), "id", "details") == [
        ("a", '{"n": 0}')
    ]

    run(activity_history_merge)
    assert rows(read_activity_history(warehouse), "id", "details") == [
        ("a", '{"n": 1}'),
        ("b", None),
    ]


def test_late_event_is_merged_after_rest_of_pull_expires(landing, run):
    expiring_file = landing.add("activity_logs", event("a"), event("b"))
    run(activity_history_merge)
    expiring_file.unlink()
    landing.add("activity_logs", event("late"))
    assert rows(run(activity_history_merge), "id") == [("a",), ("b",), ("late",)]


def test_wide_context_schema_evolves_with_new_keys(landing, run):
    landing.add(
        "alert_feed", alert("old", 0, {"code": "7"}), alert("both", 1, {"code": "8"})
    )
    assert "alert_context_ipaddress" not in run(alert_context_wide).columns
    landing.add(
        "alert_feed",
        alert("both", 2, {"IPAddress": "::1"}),
        alert("broken", 2, '{"a":'),
    )
    wide_df = run(alert_context_wide)
    assert rows(
        wide_df, "alert_uid", "alert_context_code", "alert_context_ipaddress"
    ) == [
        ("both", None, "::1"),
        ("broken", None, None),
        ("old", "7", None),
    ]


def test_wide_context_table_preserves_long_format_text_values(spark, awkward):
    wide_by_uid = {
        row.alert_uid: row.asDict()
        for row in alert_context_wide(spark, awkward).collect()
    }
    fields = compute_expected_rows("alert_context_fields", awkward).to_pylist()
    text_fields = [
        field
        for field in fields
        if field["text_value"] and field["context_key"].endswith("Name")
    ]
    assert len(text_fields) > 100
    assert all(
        wide_by_uid[field["alert_uid"]][field["column_name"]] == field["text_value"]
        for field in text_fields
    )
    assert {field["column_name"] for field in fields} <= wide_by_uid["alert-0"].keys()


def test_device_upsert_is_idempotent_and_recovers_from_interruption(
    landing, warehouse, run
):
    archived_devices = [
        device(uid, hostname="pc") for uid in ("same", "renamed", "gone")
    ]
    landing.add(
        "device_snapshots", *archived_devices, device("ahead", 9, hostname="pc")
    )
    hostnames = {"same": "PC", "renamed": "new", "ahead": "stale", "joined": ""}
    api_devices = [
        {"uid": uid, "siteUid": "site", "hostname": name}
        for uid, name in hostnames.items()
    ]
    landing.add("device_pages", make_page({"devices": api_devices}, day=7))
    table = warehouse.table("history.current_devices")

    with failing(Location, "create_text", lambda *_: table.exists()), pytest.raises(
        Stopped
    ):
        run(device_pull_upsert)
    assert rows(table.read(), "hostname") == [("PC",)] * 4

    assert rows(run(device_pull_upsert), "uid", "change", "hostname") == [
        ("ahead", "outdated", "PC"),
        ("gone", "absent", "PC"),
        ("joined", "inserted", None),
        ("renamed", "updated", "NEW"),
        ("same", "unchanged", "PC"),
    ]
    files_after_merge = files_below(table.location.path)
    assert set(rows(run(device_pull_upsert), "change")) == {("absent",), ("outdated",)}
    assert (
        files_below(table.location.path) == files_after_merge
        and table.read().count() == 5
    )


def test_partial_device_pull_writes_only_pulled_devices(landing, warehouse, run):
    landing.add("device_snapshots", *[device(f"pc {n}") for n in range(20_000)])
    run(device_pull_upsert)
    table = warehouse.table("history.current_devices")
    files_before = files_below(table.location.path)
    api_devices = [{"uid": f"pc {n}", "hostname": "new"} for n in range(0, 20_000, 100)]
    landing.add("device_pages", make_page({"devices": api_devices}, 1))
    change_counts_df = run(device_pull_upsert).groupBy("change").count()
    assert rows(change_counts_df) == [("absent", 19_800), ("updated", 200)]
    assert rows(table.read().groupBy("hostname").count()) == [
        (None, 19_800),
        ("NEW", 200),
    ]
    assert files_before.items() <= files_below(table.location.path).items()
    assert rows_below(table.location.path) == 20_200


def test_incomplete_listings_never_replace_published_sites(landing, warehouse, run):
    def make_sites_body(*uids, next_page_url=None):
        return {
            "pageDetails": {"nextPageUrl": next_page_url},
            "sites": [{"uid": uid} for uid in uids],
        }

    accounts = ["empty", "failed", "gap", "good", "quiet", "short"]
    initial_file = landing.add(
        "site_pages",
        *[
            make_page(make_sites_body("old"), account_uid=account)
            for account in accounts
        ],
    )
    run(guarded_site_replace)
    initial_file.unlink()
    landing.add(
        "site_pages",
        make_page(make_sites_body(None), 7, account_uid="empty"),
        make_page(make_sites_body("new"), 7, account_uid="failed", http_status=500),
        make_page(make_sites_body("new"), 7, page_no=1, account_uid="gap"),
        make_page(make_sites_body("new"), 7, account_uid="good"),
        make_page(
            make_sites_body("new", next_page_url="page/1"), 7, account_uid="short"
        ),
    )
    assert rows(run(guarded_site_replace), "account_uid", "site_uid", "is_stale") == [
        (
            account,
            "new" if account == "good" else "old",
            account not in ("good", "quiet"),
        )
        for account in accounts
    ]
    assert rows(
        warehouse.table("quarantine.site_listings").read(), "account_uid", "reason"
    ) == [
        ("empty", "no_sites"),
        ("failed", "unreadable_page"),
        ("gap", "missing_page"),
        ("short", "cut_short"),
    ]


def test_unarchived_devices_round_trip_and_are_excluded_once_archived(spark, landing):
    generator = EdgeCaseGenerator(5)
    records = [device(f"dev-{n}", **generator.device_fields(n, 0)) for n in range(60)]
    superseded_record = {**records[0], "hostname": "earlier"}
    null_key_record = {**records[1], "uid": None}
    api_devices = [
        to_camel_case_keys({**record, "pulled_at": None})
        for record in (superseded_record, null_key_record, *records)
    ]
    landing.add("device_pages", make_page({"devices": api_devices}))
    unarchived_rows = rows(
        flatten_devices(unarchived_device_records(spark, landing.path))
    )

    landing.add("device_snapshots", *records)
    assert unarchived_rows == rows(
        flatten_devices(read_landed(spark, landing.path, "device_snapshots"))
    )
    assert unarchived_device_records(spark, landing.path).isEmpty()


def test_backfill_reprocesses_only_incomplete_and_requested_pulls(
    landing, warehouse, run
):
    landing.add("device_snapshots", *[device("a", day) for day in (0, 1, 1, 2)])
    june_path = f"{warehouse.root.path}/snapshots/rmm/devices/api/2025/06"
    with failing(
        Location, "move_to", lambda _, target: "/06/02/" in target.path
    ), pytest.raises(Stopped):
        run(backfill_device_snapshots)
    files_after_failure = files_below(june_path)
    assert {name[:2] for name in files_after_failure} == {"01", "03"}

    def backfill_and_get_row_counts(**options):
        manifest_df = run(backfill_device_snapshots, **options)
        return [
            row_count for _, row_count in rows(manifest_df, "pulled_at", "row_count")
        ]

    assert backfill_and_get_row_counts() == [1, 1, 1]
    assert files_after_failure.items() <= files_below(june_path).items()
    files_after_retry = files_below(june_path)
    landing.add("device_snapshots", device("b", 1))
    assert backfill_and_get_row_counts(restage=[timestamp_at(2)]) == [1, 2, 1]
    assert {
        name[:2]
        for name, _ in files_below(june_path).items() - files_after_retry.items()
    } == {"02", "03"}


def test_unsupported_file_type_is_rejected_before_any_write(landing, warehouse, run):
    landing.add("device_snapshots", device("a"))
    with pytest.raises(ValueError, match="xlsx"):
        run(snapshot_export_formats, file_types=["csv", "xlsx"])
    assert not warehouse.root.exists()
