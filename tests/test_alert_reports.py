"""Boundary and tie-breaking tests for alert reports, with hand-computed expected rows."""

from datetime import date

import pytest

from fleetloom.functions.alerts import COMPETITOR_ALERTS
from fleetloom.reports.alert_contents import (
    alert_class_measures,
    alert_monitor_source,
    alert_response_actions,
    alert_status_tokens,
    normalize_alerts,
)
from fleetloom.reports.alert_trends import (
    alert_backlog_daily,
    alert_resolution_times,
    alert_storms,
    disk_full_forecast,
)
from fleetloom.reports.availability import site_availability
from fleetloom.staging.alerts import resolved_alert_page_cut
from tests.support.landing import alert, timestamp_at, device, millis

DISK_CONTEXT = {
    "@class": "perf_disk_usage_ctx",
    "diskName": "drive C:",
    "totalVolume": 800,
}


def make_alert_source(device_uid: str | None, site_uid: str = "site") -> dict:
    return {"alert_source_info": {"device_uid": device_uid, "site_uid": site_uid}}


def make_samples_context(status: str, message: str) -> dict:
    return {
        "samples": {
            "Status": status,
            "ALERT": message,
            "status": "a later one is not read",
        }
    }


def test_pagination_stops_at_first_page_older_than_five_days(landing, report):
    times = [millis(-30), millis(5, milliseconds=999), None, millis(5) - 1, millis(10)]
    pages = [
        alert("a", 10, feed="resolved", page_no=n, timestamp_ms=ms)
        for n, ms in enumerate(times)
    ]
    landing.add("alert_feed", *pages, pages[0], pages[4] | {"account_uid": "other"})
    assert report(
        resolved_alert_page_cut,
        "account_uid",
        "page_no",
        "alerts",
        "newest_alert",
        "kept",
    ) == [
        ("firm", 0, 1, timestamp_at(-30), True),
        ("firm", 1, 1, timestamp_at(5), True),
        ("firm", 2, 1, None, True),
        ("firm", 3, 1, timestamp_at(5, seconds=-1), False),
        ("firm", 4, 1, timestamp_at(10), False),
        ("other", 4, 1, timestamp_at(10), True),
    ]


def test_monitor_rules_apply_in_priority_order(landing, report):
    stopped = {"status": "STOPPED", "serviceName": "Print Spooler Service"}
    cases = [
        ({"@class": "online_offline_status_ctx", "x": "Sophos"}, "Offline Alert"),
        (DISK_CONTEXT | {"x": "Sophos"}, "Disk Usage High"),
        ({"@class": "perf_resource_usage_ctx", "x": "Sophos"}, "CPU High"),
        (stopped | {"x": "by Sophos."}, "Sophos Automation Failed"),
        (
            stopped | make_samples_context("Manual Maintenance", "sophos Sophosx"),
            "Printspooler Stopped",
        ),
        (
            make_samples_context("Manual Maintenance", "public profile is disabled"),
            "Backup Failed",
        ),
        (
            make_samples_context("Domain Zone DISABLED!", "rmm"),
            "Windows Firewall Disabled",
        ),
        (
            make_samples_context("webremote", "private domain profile is disabled"),
            "Windows Firewall Disabled",
        ),
        (
            make_samples_context("no WebRemote RMM", "public profile is disabled now"),
            "WebRemote Error",
        ),
        (make_samples_context("an RMM", "opendns"), "Competitor RMM Found"),
        (
            make_samples_context("Atera Agent is not running.", "opendns"),
            "Competitor RMM Found",
        ),
        *[
            (make_samples_context("wsus", message), "Competitor RMM Found")
            for message in COMPETITOR_ALERTS
        ],
        (make_samples_context("wsus rmms", "xOpenDNS"), "OpenDNS Automation Failed"),
        (make_samples_context("bad WSUS", "healthy"), "WSUS Misconfigured"),
        (make_samples_context("Healthy opendns", "wsus"), None),
        ('{"x": "Sophos"', None),
    ]
    landing.add(
        "alert_feed", *[alert(f"{n:02}", 0, ctx) for n, (ctx, _) in enumerate(cases)]
    )
    assert [source for _, source in report(alert_monitor_source)] == [
        name for _, name in cases
    ]


def test_normalize_alerts_fills_defaults_and_truncates_timestamps_and_diagnostics(
    landing, report
):
    resolution = {
        "feed": "resolved",
        "resolved_by": "me",
        "resolved_on": millis(1) + 999,
    }
    long_alert = alert(
        "long", diagnostics="a\r\n" + "😀" * 600, autoresolve_mins=5, **resolution
    )
    landing.add("alert_feed", alert("long"), long_alert, alert("bare", diagnostics=""))
    columns = [
        "alert_uid",
        "resolved_by",
        "resolved_on",
        "autoresolve_mins",
        "diagnostics",
    ]
    assert report(normalize_alerts, *columns) == [
        ("bare", "UKNOWN", None, 0, None),
        ("long", "me", timestamp_at(1), 5, "a  " + "😀" * 497),
    ]


def test_each_alert_class_populates_only_its_own_measures(landing, report):
    contexts = {
        "even": DISK_CONTEXT | {"freeSpace": 1, "status": "ignored"},
        "odd": DISK_CONTEXT | {"freeSpace": 3},
        "zero": DISK_CONTEXT | {"freeSpace": 3, "totalVolume": 0},
        "load": {
            "@class": "perf_resource_usage_ctx",
            "percentage": 97.5,
            "diskName": "C",
        },
        "gone": {"@class": "online_offline_status_ctx"},
        "script": {"@class": "comp_script_ctx", "samples": {"a": "1", "b": "2"}},
        "service": {"@class": "srvc_status_ctx", "status": "stopped", "percentage": 1},
    }
    landing.add(
        "alert_feed", *[alert(uid, context=ctx) for uid, ctx in contexts.items()]
    )
    columns = [
        "disk_name",
        "percent_remaining",
        "usage_percentage",
        "status",
        "sample_count",
    ]
    assert report(alert_class_measures, "alert_uid", *columns) == [
        ("even", "C", 0.12, None, None, None),
        ("gone", None, None, None, "OFFLINE", None),
        ("load", None, None, 97.5, None, None),
        ("odd", "C", 0.38, None, None, None),
        ("script", None, None, None, None, 2),
        ("service", None, None, None, "stopped", None),
        ("zero", "C", None, None, None, None),
    ]


def test_status_lines_keep_plain_tokens_in_source_order(landing, report):
    samples = {"status": " Down, É-1. ", "Status": "alert", "path": "C:\\", "": "Last"}
    contexts = {
        "full": {"samples": samples},
        "none": {"samples": {"alert": "50%"}},
        "bare": {},
    }
    landing.add(
        "alert_feed", *[alert(uid, context=ctx) for uid, ctx in contexts.items()]
    )
    assert report(alert_status_tokens) == [
        ("full", "down, é-1. - status - path - last"),
        ("none", ""),
    ]


def test_only_null_response_action_array_gets_placeholder_row(landing, report):
    early_action = {"action_time": millis() - 5, "action_type": "MAIL"}
    actions_by_uid = {
        "some": [early_action, early_action, None, {"action_time": 10**17}],
        "empty": [],
        "missing": None,
    }
    landing.add(
        "alert_feed",
        *[
            alert(uid, response_actions=actions)
            for uid, actions in actions_by_uid.items()
        ],
    )
    assert report(
        alert_response_actions, "alert_uid", "action_no", "is_placeholder", "delay_ms"
    ) == [
        ("missing", 0, True, None),
        ("some", 0, False, -5),
        ("some", 1, False, -5),
        ("some", 2, False, None),
        ("some", 3, False, None),
    ]


def test_resolution_times_exclude_negative_durations(landing, report):
    resolved = [
        alert(f"a{n}", resolved=True, resolved_on=millis(minutes=n))
        for n in (-1, 0, 10, 50)
    ]
    landing.add(
        "alert_feed", *resolved, alert("open", priority="nan", resolved_on=millis(1))
    )
    assert report(alert_resolution_times) == [
        (None, None, 5, 4, 3, 20.0, 10.0, pytest.approx(42))
    ]


def test_daily_backlog_fills_date_gaps_and_is_never_negative(landing, report):
    landing.add(
        "alert_feed",
        alert("slow", resolved=True, resolved_on=millis(2)),
        alert("backwards", resolved=True, resolved_on=millis(-3)),
        alert("stays", timestamp_ms=millis(1) - 1),
    )
    assert report(alert_backlog_daily, "day", "opened", "closed", "open_at_end") == [
        (date(2025, 6, 1), 3, 1, 2),
        (date(2025, 6, 2), 0, 0, 2),
        (date(2025, 6, 3), 0, 1, 1),
    ]


def test_alert_storm_spans_ten_minute_gap_and_requires_three_devices(landing, report):
    times = [millis(minutes=n) for n in (0, 10, 20, 20)] + [millis(minutes=30) + 1] * 4
    devices = ["a", "b", "c", "c", "a", "b", "b", None]
    alerts = [
        alert(f"{n}", timestamp_ms=times[n], **make_alert_source(devices[n]))
        for n in range(8)
    ]
    alerts[0]["alert_context"] = '{"@class": "online_offline_status_ctx"}'
    landing.add("alert_feed", *alerts)
    assert report(alert_storms) == [
        ("site", timestamp_at(), timestamp_at(minutes=20), 4, 3, 1)
    ]


def test_disk_forecast_requires_three_readings_spanning_a_day_and_negative_slope(
    landing, report
):
    readings = {
        "falling": {0: 320, 0.5: 280, 1: 240},
        "steady": {0: 80, 1: 80, 2: 80},
        "brief": {0: 320, 0.5: 280, 0.999: 240},
        "sparse": {0: 320, 9: 240},
    }
    landing.add(
        "alert_feed",
        *[
            alert(
                f"{uid} {day}",
                day,
                DISK_CONTEXT | {"freeSpace": free_space},
                **make_alert_source(uid),
            )
            for uid, series in readings.items()
            for day, free_space in series.items()
        ],
    )
    assert report(
        disk_full_forecast,
        "device_uid",
        "slope_per_day",
        "fitted_percent",
        "days_to_full",
    ) == [
        pytest.approx(("falling", -10, 30, 3)),
        pytest.approx(("steady", 0, 10, None)),
    ]


def test_availability_merges_overlapping_outages_and_splits_by_site_and_month(
    landing, report
):
    records = [
        device("pc", -2),
        device("pc", 2, site_uid="new"),
        device("gone", -2, deleted=True),
    ]
    landing.add("device_snapshots", *records)
    offline = {"@class": "online_offline_status_ctx"}
    landing.add(
        "alert_feed",
        *[
            alert(
                f"{start}",
                start,
                offline,
                resolved=True,
                resolved_on=millis(end),
                **make_alert_source("pc"),
            )
            for start, end in [(-9, -1.5), (-0.5, 0.5), (0, 1), (1.5, 1.25)]
        ],
        alert("still open", 5, offline, **make_alert_source("pc")),
    )
    ms_per_day = 86_400_000
    assert report(site_availability, clock=timestamp_at(6)) == [
        ("new", date(2025, 6, 1), 1, 4 * ms_per_day, ms_per_day, 0.75),
        ("site", date(2025, 5, 1), 1, 2 * ms_per_day, ms_per_day, 0.5),
        ("site", date(2025, 6, 1), 1, 2 * ms_per_day, ms_per_day, 0.5),
    ]
