"""Boundary and tie-breaking tests for device and release reports, with hand-computed results."""

from datetime import date, timedelta

from fleetloom.reports.devices import (
    device_custom_field_usage,
    device_health_flags,
    device_os_parse,
    fleet_churn,
    fleet_health_trend,
    reboot_pending_streaks,
    site_health_scorecard,
)
from fleetloom.reports.identity import device_identity_groups
from fleetloom.reports.lifecycle import (
    advisory_affected_devices,
    client_upgrade_notices,
    eol_exposure_by_site,
    lifecycle_build_picks,
    lifecycle_match_gaps,
    lifecycle_release_parse,
    lifecycle_support_lists,
)
from fleetloom.staging.lifecycle import stage_product_names
from tests.support.landing import timestamp_at, device, feed, millis

AS_OF = date(2025, 7, 1)


def windows(uid: str, build: str, name: str = "10 Pro", **fields) -> dict:
    return device(uid, operating_system=f"Microsoft Windows {name} {build}", **fields)


def make_patch_counts(installed: int, pending: int) -> dict:
    return {
        "patch_management": {
            "patches_installed": installed,
            "patches_approved_pending": pending,
        }
    }


def test_os_parse_returns_one_row_per_distinct_record(landing, report):
    server = windows("server", "6.3.9600", "Server 2012 R2 Standard")
    landing.add("device_snapshots", server, server, device("blank"))
    assert [row[2:] for row in report(device_os_parse)] == [
        (None, None, "Unknown", None, False, None),
        (
            "Microsoft Windows Server 2012 R2 Standard",
            "6.3.9600",
            "Microsoft",
            "Standard",
            False,
            "2012 R2",
        ),
    ]


def test_health_metrics_by_device_site_and_pull(landing, report):
    protected = {"antivirus": {"antivirus_status": "RunningAndUpToDate"}}
    landing.add(
        "device_snapshots",
        device(
            "online",
            online=True,
            last_seen=1,
            hostname="ip-10",
            **protected,
            **make_patch_counts(3, 1),
        ),
        device(
            "edge", last_seen=millis(-30), hostname="null", **make_patch_counts(0, 0)
        ),
        device("stale", last_seen=millis(-30) - 1, device_type={"category": "SERVER"}),
        device("deleted", deleted=True, last_seen=1, hostname=""),
    )
    columns = [
        "hostname",
        "cloud_category",
        "offline_last_30_days",
        "patch_status_percentage",
    ]
    assert report(device_health_flags, "uid", *columns) == [
        ("deleted", None, None, 1, None),
        ("edge", "NULL", None, 0, 0.0),
        ("online", "IP-10", "AWS", 0, 75.0),
        ("stale", None, None, 1, None),
    ]
    assert report(site_health_scorecard) == [("site", 3, 1, 1, 0, 1, 0, 1, 0, 1, 37.5)]
    assert report(fleet_health_trend) == [
        (timestamp_at(), account, os_type, 3, 1 / 3, 1, 0, 37.5)
        for account in (None, "firm")
        for os_type in (None, "Unknown")
    ]


def test_custom_field_mode_breaks_ties_by_smallest_value(landing, report):
    values = ["b", "b", "B", "B", "a", "", "null", None]
    records = [
        device(f"{n}", 1, udf={"udf30": value}) for n, value in enumerate(values)
    ]
    landing.add("device_snapshots", *records, device("0", udf={"udf2": "superseded"}))
    assert report(device_custom_field_usage) == [("firm", 30, 5, 5 / 8, 3, "B", 2)]


def test_churn_distinguishes_returning_from_new_devices(landing, report):
    uids_by_day = {0: "aab", 7: "bc", 21: "acd"}
    records = [device(uid, day) for day, uids in uids_by_day.items() for uid in uids]
    landing.add("device_snapshots", *records, device("a", 14, account_uid="other"))
    assert report(fleet_churn) == [
        ("firm", timestamp_at(0), 2, 2, 0, 0),
        ("firm", timestamp_at(7), 2, 1, 0, 1),
        ("firm", timestamp_at(21), 3, 1, 1, 1),
        ("other", timestamp_at(14), 1, 1, 0, 0),
    ]


def test_reboot_pending_streak_ends_on_null_flag_but_not_on_missed_pull(
    landing, report
):
    flags = {0: True, 2: True, 3: None, 4: True, 5: False, 6: True, 7: True}
    records = [
        device("a", day, reboot_required=flag, site_uid=f"s{day}")
        for day, flag in flags.items()
    ]
    landing.add("device_snapshots", *records, records[3], device("b", 1))
    assert report(reboot_pending_streaks) == [
        ("a", timestamp_at(0), timestamp_at(2), 2, timestamp_at(3), "s2"),
        ("a", timestamp_at(6), timestamp_at(7), 2, None, "s7"),
    ]


def test_identity_groups_link_devices_transitively_by_hostname_and_serial(
    landing, report
):
    landing.add(
        "device_snapshots",
        device("a", hostname="PC"),
        device("b", hostname=" pc ", udf={"udf1": "x1"}, last_seen=5),
        device("c", 7, site_uid="far", udf={"udf1": "X1"}, last_seen=5),
        device("d", hostname="PC", site_uid="far", udf={"udf1": "null"}),
        device("e", udf={"udf1": "NULL"}),
    )
    assert report(device_identity_groups) == [
        *[(uid, "a", 3, "b") for uid in "abc"],
        *[(uid, uid, 1, uid) for uid in "de"],
    ]


def test_release_cycles_and_products_preserve_feed_order(landing, report):
    server_cycles = [
        {"cycle": "2008-R2-SP1", "releaseLabel": "2008 R2"},
        {"cycle": "23H2"},
    ]
    desktop_cycles = [{"cycle": "10-iot", "releaseLabel": "10 (E) IoT"}]
    products = feed("all", ["b", None, "b"])
    landing.add(
        "lifecycle_feeds",
        feed("windows-server", server_cycles),
        feed("windows", desktop_cycles),
        products,
    )
    columns = [
        "is_server",
        "item_no",
        "service_pack",
        "os_release_edition",
        "release_info",
    ]
    assert report(lifecycle_release_parse, *columns) == [
        (False, 0, None, "IoT", "10"),
        (True, 0, "SP1", "Standard", "2008 R2"),
        (True, 1, None, "Standard", "23H2"),
    ]
    assert report(stage_product_names) == [(0, "b"), (1, None), (2, "b")]


def test_support_lists_limit_to_first_ten_before_sorting(landing, report):
    days = [0, -5, -5, *range(-19, -11), -1, 1, 2]
    cycles = [{"support": str(AS_OF + timedelta(day))} for day in days]
    cycles[-1]["releaseDate"] = "2001-01-01"
    landing.add("lifecycle_feeds", feed("windows", [*cycles, {"support": True}]))
    assert report(lifecycle_support_lists, "list_name", "list_rank", "item_no") == [
        *[
            ("eol", rank, item)
            for rank, item in enumerate([1, 2, 10, 9, 8, 7, 6, 5, 4, 3], 1)
        ],
        ("newest", 1, 13),
        ("newest", 2, 12),
    ]


def test_upgrade_notices_cover_desktops_on_same_os_at_or_below_unsupported_build(
    landing, report
):
    cycles = [
        {
            "cycle": "10, version 22H2 (W)",
            "support": "2026-01-01",
            "latest": "10.0.2000",
        },
        {
            "cycle": "10, version 21H2 (E)",
            "support": "2025-06-02",
            "latest": "10.0.1500",
        },
        {
            "cycle": "10, version 21H1 (E)(W)",
            "support": "2025-06-01",
            "latest": "10.0.1000",
        },
    ]
    landing.add("lifecycle_feeds", feed("windows", cycles))
    landing.add(
        "device_snapshots",
        *[windows(f"build {build}", f"10.0.{build}") for build in (900, 1000, 1001)],
        windows("newer system", "10.0.900", "11 Pro"),
        windows("server", "10.0.900", device_type={"category": "Server"}),
        windows("deleted", "10.0.900", deleted=True),
    )
    assert report(lifecycle_build_picks, "os_number", "list_rank", "release_name") == [
        ("10", 2, "21H1")
    ]
    assert report(advisory_affected_devices, "uid") == [("build 1000",), ("build 900",)]
    assert report(client_upgrade_notices, "site_uid", "notice") == [
        (
            "site",
            "Support for Windows 10, release 21H1, ended on June 1st, 2025. 2 of your computers "
            "still run it or an older release. We will start upgrading on July 8th, 2025.",
        )
    ]


def test_reports_eol_exposure_bands_and_mismatched_join_keys(landing, report):
    days = [0, 1, 90, 91, 365, 366]
    defaults = {"releaseLabel": "10 (W)", "lts": False}
    cycles = [
        defaults | {"latest": f"10.0.{n}", "eol": str(AS_OF + timedelta(n))}
        for n in days
    ]
    landing.add("lifecycle_feeds", feed("windows", cycles))
    unmatched = {
        "os_build": windows("a", "10.0.7"),
        "is_server": windows("b", "10.0.1", device_type={"category": "Server"}),
        "release_info": windows("c", "10.0.1", "11 Enterprise"),
        "os_release_edition": windows("d", "10.0.1", "10 Enterprise"),
        "os_is_lts": windows("e", "10.0.1", "10 Pro LTSC"),
    }
    landing.add(
        "device_snapshots",
        *[windows(f"{n}", f"10.0.{n}") for n in days],
        *unmatched.values(),
    )
    assert report(eol_exposure_by_site, "band", "devices", "servers") == [
        ("ended", 1, 0),
        ("later", 1, 0),
        ("unknown", 5, 1),
        ("within_365_days", 2, 0),
        ("within_90_days", 2, 0),
    ]
    assert report(lifecycle_match_gaps, "failed_key", "operating_system") == sorted(
        (key, record["operating_system"]) for key, record in unmatched.items()
    )
