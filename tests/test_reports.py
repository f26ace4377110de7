"""Tests for report and check parameters and side outputs. SQL parity is tested elsewhere."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetloom.quality.devices import device_record_validation
from fleetloom.quality.pages import landing_page_audit
from fleetloom.reports.activity import activity_log_search, activity_volume_spikes
from fleetloom.reports.alert_contents import alert_monitor_source
from fleetloom.reports.devices import decommission_candidates
from fleetloom.reports.lifecycle import lifecycle_advisory
from tests.support.landing import (
    alert,
    timestamp_at,
    device,
    event,
    feed,
    millis,
    make_page,
    rows,
)


def test_search_filters_are_optional_and_can_be_combined(spark, landing):
    def make_user_event(event_id: str, day: int, site_id: int, user_id: int) -> dict:
        return event(
            event_id,
            day,
            site={"id": site_id},
            user_info={"id": user_id},
            entity="User",
        )

    events = [
        make_user_event("a", 0, 1, 7),
        make_user_event("b", 1, 1, 7),
        make_user_event("c", 2, 1, 8),
        make_user_event("d", 3, 2, 7),
    ]
    superseded = make_user_event("d", 2, 1, 7)
    landing.add("activity_logs", *events, superseded)
    unset_filters = dict.fromkeys(
        ["since", "until", "entities", "categories", "actions"]
    )

    def search_ids(**filters) -> str:
        result_df = activity_log_search(spark, landing.path, **unset_filters | filters)
        return "".join(event_id for _, event_id in rows(result_df, "seq", "id"))

    assert search_ids() == "dcba"
    assert (
        search_ids(order="asc", site_ids=[1], user_ids=[7], entities=["USER"]) == "ab"
    )
    assert search_ids(since=timestamp_at(1), until=timestamp_at(3)) == "cb"
    assert search_ids(actions=[]) == ""
    with pytest.raises(ValueError, match="order"):
        search_ids(order="sideways")


def test_daily_count_equal_to_threshold_is_not_a_spike(spark, landing):
    # Daily counts alternating between 6 and 0 have mean 3 and stddev 3, so the threshold is 12.
    daily_counts_by_site = {
        site: {**dict.fromkeys(range(0, 14, 2), 6), 14: site} for site in (12, 13)
    }
    events = [
        event(f"{site}-{day}-{i}", day, site={"id": site})
        for site, counts in daily_counts_by_site.items()
        for day, total in counts.items()
        for i in range(total)
    ]
    landing.add("activity_logs", *events)
    assert rows(activity_volume_spikes(spark, landing.path).drop("site_id", "day")) == [
        (12, 3.0, 3.0, False),
        (13, 3.0, 3.0, True),
    ]


def test_decommission_candidates_exclude_devices_with_recent_activity(spark, landing):
    uids = ["silent", "logging", "alerting", "long quiet"]
    offline_devices = [
        device(uid, id=i, last_seen=millis(-40.5)) for i, uid in enumerate(uids)
    ]
    landing.add(
        "device_snapshots",
        *offline_devices,
        device("unlisted", -7, id=9, last_seen=millis(-90)),
    )
    landing.add(
        "activity_logs", event("a", -30, device_id=1), event("b", -30.01, device_id=3)
    )
    landing.add(
        "alert_feed", alert("a", -30, alert_source_info={"device_uid": "alerting"})
    )
    candidates_df = decommission_candidates(spark, landing.path)
    assert rows(candidates_df, "uid", "days_silent") == [
        ("long quiet", 40),
        ("silent", 40),
    ]


def test_lifecycle_advisory_uses_as_of_date(spark, landing):
    cycle = {
        "cycle": "11, version 23H2 (W)",
        "releaseDate": "2023-10-31",
        "support": "2025-11-11",
    }
    landing.add("lifecycle_feeds", feed("windows", [cycle]))
    assert rows(lifecycle_advisory(spark, landing.path, date(2025, 10, 26))) == [
        (
            "Windows 11",
            "",
            "23H2",
            "October 31st, 2023",
            None,
            None,
            "November 2nd, 2025",
        )
    ]
    assert rows(lifecycle_advisory(spark, landing.path, date(2025, 12, 27))) == [
        (
            "Windows 11",
            "",
            None,
            None,
            "23H2",
            "November 11th, 2025",
            "January 3rd, 2026",
        )
    ]
    assert lifecycle_advisory(spark, landing.path, date(2025, 11, 11)).isEmpty()


def test_competitor_detection_accepts_additional_messages(spark, landing):
    message = "Other Agent is not running."
    landing.add("alert_feed", alert("a", context={"samples": {"Status": message}}))
    assert rows(alert_monitor_source(spark, landing.path)) == [("a", None)]
    assert rows(alert_monitor_source(spark, landing.path, [message])) == [
        ("a", "Competitor RMM Found")
    ]


def test_audit_quarantines_bad_responses_idempotently(landing, warehouse, run):
    landing.add(
        "device_pages", make_page({"devices": []}), make_page('{"devices": [{}')
    )
    landing.add("account_pages", make_page({"error": "busy"}, http_status=429))
    for _ in range(2):
        run(landing_page_audit)
    assert rows(
        warehouse.table("quarantine.responses").read(), "source", "verdict", "body"
    ) == [
        ("account_pages", "http_error", '{"error": "busy"}'),
        ("device_pages", "bad_json", '{"devices": [{}'),
    ]


def test_validation_quarantines_full_records_and_reports_counts_per_pull(
    landing, warehouse, run
):
    valid_fields = {
        "hostname": "pc",
        "operating_system": "Linux 1.2.3",
        "device_type": {"category": "Desktop"},
        "patch_management": {"patches_approved_pending": 0, "patches_installed": 0},
    }
    invalid_device = device(
        "bad", **valid_fields | {"hostname": " NULL ", "description": "kept"}
    )
    landing.add(
        "device_snapshots",
        device("ok", **valid_fields),
        device("ok", 7, **valid_fields),
        invalid_device,
        invalid_device,
    )
    for _ in range(2):
        run(device_record_validation)
    assert rows(
        warehouse.table("quarantine.device_records").read(), "description", "rules"
    ) == [("kept", ["repeated", "no_hostname"])]
    report_df = warehouse.table("quality.device_validation").read()
    assert rows(report_df) == [(timestamp_at(), 1, 1), (timestamp_at(7), 1, 0)]


def test_validation_rejects_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"id": ["text"]}), tmp_path / "device_snapshots.parquet")
    with pytest.raises(
        ValueError, match="id is string, declared bigint; uid is missing"
    ):
        device_record_validation(spark, str(tmp_path))
