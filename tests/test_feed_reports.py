"""Tests for page, asset and account reports against hand-computed expected rows.

The malformed responses are synthetic test data.
"""

from datetime import date, timedelta
from decimal import Decimal

from fleetloom.quality.pages import feed_freshness, page_chain_walk
from fleetloom.quality.reconciliation import (
    asset_device_reconciliation,
    site_count_reconciliation,
)
from fleetloom.quality.schemas import asset_column_types, details_schema_drift
from fleetloom.reports.accounts import account_license_usage
from fleetloom.reports.assets import warranty_outlook
from fleetloom.reports.variables import effective_site_variables
from tests.support.landing import (
    ASSET_HEADER,
    alert,
    timestamp_at,
    device,
    event,
    make_export,
    make_page,
)


def make_asset_export(*records: dict) -> dict:
    lines = (
        ",".join(str(record.get(name, "")) for name in ASSET_HEADER.split(","))
        for record in records
    )
    return make_export("\n".join([ASSET_HEADER, *lines]))


def test_feed_freshness_reports_stalled_and_empty_feeds(landing, report):
    landing.add(
        "device_pages", make_page({}), make_page({}, 1), make_page("{", 1, page_no=1)
    )
    landing.add("site_pages", make_page({}, 60))
    landing.add("alert_feed", alert("a", 59))
    landing.add("activity_logs", event("e", 59.5))
    assert report(
        feed_freshness, "source", "account_uid", "pulls", "sound_pulls", "hours_behind"
    ) == [
        ("account_pages", "firm", 0, 0, None),
        ("activity_logs", None, 1, 1, 12.0),
        ("alert_feed", "firm", 1, 1, 24.0),
        ("asset_exports", "firm", 0, 0, None),
        ("device_pages", "firm", 2, 1, 1440.0),
        ("lifecycle_feeds", None, 0, 0, None),
        ("site_pages", "firm", 1, 1, 0.0),
        ("variable_pages", "firm", 0, 0, None),
    ]
    assert ("site_pages", 48.0) in report(
        feed_freshness, "source", "hours_behind", clock=timestamp_at(62)
    )


def test_page_chain_walk_stops_at_malformed_page_and_handles_cycles(landing, report):
    def make_linked_page(page_no: int, next_page_no: int | None, day: int = 0) -> dict:
        details = {
            "nextPageUrl": None if next_page_no is None else f"page/{next_page_no}"
        }
        return make_page(
            {"pageDetails": details}, day, page_no, page_id=10 * day + page_no
        )

    broken_chain = [
        make_linked_page(0, 1),
        make_page("{", page_no=1, page_id=1),
        make_linked_page(2, 9),
        make_linked_page(3, None),
    ]
    landing.add(
        "site_pages",
        *broken_chain,
        make_linked_page(0, 2, 1),
        make_linked_page(1, 0, 1),
        make_linked_page(2, 1, 1),
    )
    assert report(page_chain_walk, "page_id", "hops", "link_state") == [
        (0, 0, "linked"),
        (1, 1, "unreadable"),
        (2, None, "dangling"),
        (3, None, "last"),
        (10, 0, "linked"),
        (11, 2, "linked"),
        (12, 1, "linked"),
    ]


def test_site_counts_are_reconciled_only_for_pulls_in_both_feeds(landing, report):
    counts = [("right", 1), ("wrong", 2), ("silent", None), ("right", 5)]
    sites = [{"uid": uid, "devicesStatus": {"numberOfDevices": n}} for uid, n in counts]
    landing.add(
        "site_pages", make_page({"sites": sites}), make_page({"sites": sites}, 7)
    )
    devices = [
        device(site, site_uid=site, deleted=True)
        for site in ("right", "right", "unlisted")
    ]
    landing.add("device_snapshots", *devices, device("later", 14))
    assert [row[1:] for row in report(site_count_reconciliation)] == [
        ("right", 1, 1, 0, "match"),
        ("silent", None, 0, None, "not_reported"),
        ("unlisted", None, 1, None, "site_missing"),
        ("wrong", 2, 0, 2, "mismatch"),
    ]


def test_serials_match_case_insensitively_within_account(landing, report):
    serials = {"a": " s1", "b": "S2", "c": "s2", "d": "S3", "e": "null"}
    landing.add(
        "asset_exports",
        make_asset_export(
            *[{"uid": uid, "Serial": serial} for uid, serial in serials.items()]
        ),
    )
    records = [
        device(uid, udf={"udf1": serial})
        for uid, serial in zip("xyz", ["S1 ", "S2", "S3"])
    ]
    landing.add("device_snapshots", *records[:2], records[2] | {"account_uid": "other"})
    assert report(asset_device_reconciliation) == [
        ("firm", "S1", 1, 1, "a", "x", "matched"),
        ("firm", "S2", 2, 1, "b", "y", "ambiguous"),
        ("firm", "S3", 1, 0, "d", None, "asset_only"),
        ("other", "S3", 0, 1, None, "z", "device_only"),
    ]


def test_type_inference_requires_all_non_empty_values_to_match(landing, report):
    first = {
        "Cost": "1",
        "MemoryGb": "-8",
        "Type": "TRUE",
        "Purchased": "2024-02-29",
        "Serial": " 1",
    }
    second = {"Cost": "2.5", "Type": "false", "Expires": "2025-02-29"}
    landing.add("asset_exports", make_asset_export(first, second))
    actual = report(asset_column_types, "column_name", "inferred_type", "filled_values")
    assert [row for row in actual if row[1:] != ("string", 0)] == [
        ("Cost", "number", 2),
        ("Expires", "string", 1),
        ("MemoryGb", "integer", 1),
        ("Purchased", "date", 1),
        ("Serial", "string", 1),
        ("Type", "boolean", 2),
    ]


def test_warranty_ending_today_is_not_expired(landing, report):
    day_offsets = [-1, 0, 90, 90, 91, 365, 366]
    records = [
        {"Expires": date(2025, 7, 1) + timedelta(offset), "Cost": "0.10"}
        for offset in day_offsets
    ]
    landing.add("asset_exports", make_asset_export(*records, {"uid": "undated"}))
    assert report(warranty_outlook, "band", "assets", "total_cost") == [
        ("expired", 1, Decimal("0.1")),
        ("later", 1, Decimal("0.1")),
        ("unknown", 1, None),
        ("within_365_days", 2, Decimal("0.2")),
        ("within_90_days", 2, Decimal("0.2")),
    ]


def test_schema_drift_distinguishes_numeric_strings_from_numbers(landing, report):
    details = [{"a.b": 1}, {"a.b": "1"}, {"a.b": 2.5, "c": None}, {}, '{"a.b":']
    events = [event(f"{day}", day, payload) for day, payload in enumerate(details)]
    landing.add("activity_logs", *events, event("3", 0, {"superseded": 1}))
    assert [row[1:] for row in report(details_schema_drift)] == [
        ("a.b", "number", 2, 0.5, timestamp_at(0), timestamp_at(2)),
        ("a.b", "string", 1, 0.25, timestamp_at(1), timestamp_at(1)),
        ("c", "null", 1, 0.25, timestamp_at(2), timestamp_at(2)),
    ]


def test_license_growth_skips_null_counts_and_zero_limit_gives_null_share(
    landing, report
):
    bodies = [
        {
            "devicesStatus": {"numberOfDevices": device_count},
            "descriptor": {"deviceLimit": limit},
        }
        for device_count, limit in [(8, 10), (None, 10), (12, 10), (11, 0)]
    ]
    landing.add(
        "account_pages",
        *[make_page(body, day) for day, body in enumerate(bodies)],
        make_page(bodies[3]),
    )
    assert report(
        account_license_usage, "pulled_at", "free_seats", "used_share", "growth"
    ) == [
        (timestamp_at(0), 2, 0.8, None),
        (timestamp_at(1), None, None, None),
        (timestamp_at(2), -2, 1.2, 4),
        (timestamp_at(3), -11, None, -1),
    ]


def test_site_variable_overrides_account_variable_even_when_null(landing, report):
    def make_variable_page(
        site_uid: str | None, *pairs: tuple, page_no: int = 0
    ) -> dict:
        variables = [{"name": name, "value": value} for name, value in pairs]
        return make_page({"variables": variables}, page_no=page_no, site_uid=site_uid)

    landing.add(
        "variable_pages",
        make_variable_page(None, ("Ring", "last"), page_no=1),
        make_variable_page(None, ("Ring", "first"), (None, "nameless")),
        make_variable_page("own", ("Ring", "x"), ("Ring", None), ("ring", "y")),
        make_variable_page("empty"),
        make_variable_page("spoilt", ("Ring", "z")),
        make_page("{", page_no=1, site_uid="spoilt"),
    )
    assert report(effective_site_variables, "site_uid", "name", "value", "origin") == [
        ("empty", "Ring", "last", "account"),
        ("own", "Ring", None, "override"),
        ("own", "ring", "y", "site"),
    ]
