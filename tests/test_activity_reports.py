"""Boundary and tie-breaking tests for patch and job reports, with hand-computed expected rows."""

from datetime import date
from itertools import count

from fleetloom.marts.overview import device_overview
from fleetloom.marts.timeline import device_timeline
from fleetloom.reports.activity import job_run_outcomes, technician_time_by_site
from fleetloom.reports.patches import (
    alerts_around_patches,
    maintenance_window_adherence,
    patch_events_point_in_time,
    patch_outcomes_by_kb,
    patch_retry_outcomes,
    patch_rollout_curve,
    patch_text_parse,
    patch_top_errors,
)
from tests.support.landing import alert, timestamp_at, device, event, millis

_id_counter = count()


def make_install_event(
    success: bool | None, day: float = 0, pc: int = 1, title: str = "", **fields
) -> dict:
    """Build an install event for patch 'fix' on device 'pc <n>' at site 1."""
    fields = {"success": success, "patch_uid": "fix", **fields}
    details = {f"patch_activity.{name}": value for name, value in fields.items()}
    details |= {"device.uid": f"pc {pc}", "patch_update.title": title}
    return event(f"e{next(_id_counter)}", day, details, device_id=pc, site={"id": 1})


def test_job_outcomes_use_monday_weeks_and_exclude_recategorised_events(
    landing, report
):
    statuses = [
        (0.999, "SUCCESS"),
        (1, "Failed"),
        (2, "odd"),
        (7.999, "warning"),
        (3, "expired"),
    ]
    runs = [
        event(status, day, {"job.status": status}, category="job")
        for day, status in statuses
    ]
    landing.add("activity_logs", *runs, event("expired", 4))
    assert report(job_run_outcomes) == [
        (None, date(2025, 5, 26), 1, 1, 1, 0, 0, 0, 0, 0),
        (None, date(2025, 6, 2), 3, 1, 0, 1, 1, 0, 1, 0),
    ]


def test_technician_session_spans_thirty_minute_gap_and_other_site_activity(
    landing, report
):
    activities = [
        (1, 7, 0),
        (1, 7, 1800),
        (1, 7, 3601),
        (2, 7, 900),
        (1, 8, 900),
        (1, None, 5),
    ]
    landing.add(
        "activity_logs",
        *[
            event(
                f"{n}",
                category="remote",
                site={"id": site},
                user_info={"id": user},
                date_s=second,
            )
            for n, (site, user, second) in enumerate(activities)
        ],
    )
    assert report(technician_time_by_site) == [
        (1, 2, 3, 4, 1800, 1800),
        (2, 1, 1, 1, 0, 0),
    ]


def test_patch_text_parse_extracts_last_kb_and_untrimmed_lines(landing, report):
    result = "HResult : 0x80A\nUpdate Source : WSUS\nMessage Text : no room\r\nmore"
    landing.add(
        "activity_logs",
        make_install_event(False, title="Big Fix (KB1) (KB22)", result=result),
        event("z"),
    )
    columns = ["patch_title", "kb_id", "hresult", "update_source", "message_text"]
    assert report(patch_text_parse, *columns) == [
        (None,) * 5,
        ("Big Fix", "KB22", "0x80A", "WSUS", "no room\r"),
    ]


def test_outcomes_by_kb_ignore_unknown_results_and_negative_durations(landing, report):
    attempts = [(True, 1), (False, 2), (False, 4), (None, 13), (False, -1)]
    landing.add(
        "activity_logs",
        *[
            make_install_event(
                ok,
                title="Fix (KB1)",
                patch_install_start=0,
                patch_install_end=60_000 * minutes,
            )
            for ok, minutes in attempts
        ],
        event("bare", device_id=None),
    )
    assert report(patch_outcomes_by_kb) == [
        (None, 1, 0, 0, 0, None, None, None),
        ("KB1", 5, 1, 1, 3, 0.75, 5.0, 3.0),
    ]


def test_top_errors_break_ties_by_code_point_and_compute_share_over_all_codes(
    landing, report
):
    failures = [
        make_install_event(False, result=f"HResult : 0x{code}") for code in "ffaBc"
    ]
    landing.add(
        "activity_logs",
        *failures,
        make_install_event(True, result="HResult : 0xc"),
        make_install_event(False),
    )
    assert report(patch_top_errors, "error_rank", "hresult", "failures", "share") == [
        (1, "0xf", 2, 0.4),
        (2, "0xB", 1, 0.2),
        (3, "0xa", 1, 0.2),
    ]


def test_retry_outcomes_and_rollout_curve_use_first_success(landing, report):
    landing.add(
        "activity_logs",
        *[make_install_event(ok, 0, pc=1) for ok in (False, True)],
        *[
            make_install_event(ok, day, pc=2)
            for day, ok in enumerate([False, False, True, False, True])
        ],
        *[
            make_install_event(ok, 1, pc=pc)
            for pc, ok in ((3, False), (4, False), (5, None))
        ],
    )
    columns = [
        "device_id",
        "attempts",
        "failures_before_success",
        "seconds_to_success",
        "outcome",
    ]
    assert report(patch_retry_outcomes, *columns) == [
        (1, 2, 0, 0, "first_try"),
        (2, 5, 2, 2 * 86_400, "recovered"),
        (3, 1, 1, None, "failing"),
        (4, 1, 1, None, "failing"),
    ]
    assert report(patch_rollout_curve) == [
        ("fix", date(2025, 6, 1), 1, 1, 0.25),
        ("fix", date(2025, 6, 3), 1, 2, 0.5),
    ]


def test_point_in_time_join_uses_latest_snapshot_at_or_before_event(landing, report):
    records = [
        device("pc 1", day, operating_system=f"of day {day}") for day in (0, 7, 7)
    ]
    landing.add("device_snapshots", *records)
    landing.add(
        "activity_logs", *[make_install_event(True, day) for day in (-0.5, 6.5, 7, 300)]
    )
    assert report(patch_events_point_in_time, "activity_date", "operating_system") == [
        (timestamp_at(-0.5), None),
        (timestamp_at(6.5), "of day 0"),
        (timestamp_at(7), "of day 7"),
        (timestamp_at(300), "of day 7"),
    ]


def test_counts_alerts_within_one_day_of_install_excluding_install_timestamp(
    landing, report
):
    landing.add(
        "activity_logs",
        make_install_event(True),
        make_install_event(True),
        make_install_event(False),
        make_install_event(True, pc=2),
    )
    times = [
        millis(-1) - 1,
        millis(-1),
        millis(),
        millis() + 1,
        millis(1),
        millis(1) + 1,
    ]
    source = {"device_uid": "pc 1"}
    landing.add(
        "alert_feed",
        *[alert(f"{n}", timestamp_ms=n, alert_source_info=source) for n in times],
    )
    assert report(alerts_around_patches) == [("fix", 3, 2, 4, 2)]


def test_maintenance_window_is_half_open_in_local_time_with_dst(landing, report):
    zones = {"pc 1": "Europe/Berlin", "pc 2": "UTC"}
    landing.add(
        "device_snapshots",
        *[device(uid, udf={"udf10": zone}) for uid, zone in zones.items()],
    )
    start_times = [
        millis(hours=21) - 1,
        millis(hours=21),
        millis(),
        millis(hours=3) - 1,
        millis(hours=3),
    ]
    installs = [
        make_install_event(True, patch_install_start=start) for start in start_times
    ]
    other_installs = [
        make_install_event(True, pc=pc, patch_install_start=millis()) for pc in (2, 3)
    ]
    landing.add("activity_logs", *installs, *other_installs, make_install_event(True))
    assert report(maintenance_window_adherence) == [("site", 6, 3, 2, 1)]


def test_device_overview_deduplicates_events_and_alerts(landing, report):
    landing.add(
        "device_snapshots",
        device("busy", id=9),
        device("busy", 1),
        device("idle", id=2),
    )
    events = [
        make_install_event(False),
        make_install_event(None),
        event("job", 3, category="job"),
        make_install_event(True, pc=9),
    ]
    landing.add(
        "activity_logs",
        *events,
        *events,
        event("undated", category="remote", date_s=10**13),
    )
    source = {"alert_source_info": {"device_uid": "busy"}}
    alerts = [
        alert("a", **source),
        alert("a", feed="resolved", **source),
        alert("b", 2, **source),
    ]
    landing.add("alert_feed", *alerts)
    assert [row[:1] + row[5:] for row in report(device_overview)] == [
        ("busy", 2, 1, 1, 1, timestamp_at(3), 2, 1, timestamp_at(2)),
        ("idle", 0, 0, 0, 0, None, 0, 0, None),
    ]


def test_device_timeline_carries_forward_open_alerts_and_last_patch_across_days(
    landing, report
):
    landing.add("device_snapshots", device("pc", deleted=True))
    landing.add(
        "activity_logs", event("b", 1), event("B", 1), event("job", 3, category="job")
    )
    source = {"alert_source_info": {"device_uid": "pc"}, "resolved": True}
    landing.add(
        "alert_feed",
        alert("long", resolved_on=millis(5), **source),
        alert("brief", 1, **source),
    )
    assert report(
        device_timeline, "seq", "kind", "entry_id", "open_alerts", "last_patch_id"
    ) == [
        (1, "alert_raised", "long", 1, None),
        (2, "activity", "B", 1, "B"),
        (3, "activity", "b", 1, "b"),
        (4, "alert_raised", "brief", 2, "b"),
        (5, "alert_resolved", "brief", 1, "b"),
        (6, "activity", "job", 1, "b"),
        (7, "alert_resolved", "long", 0, "b"),
    ]
