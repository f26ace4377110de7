"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor
from random import Random

import pytest

from fleetloom.reports.estimates import (
    approx_active_devices,
    approx_install_time_quantiles,
    approx_noisy_devices,
)
from tests.support.landing import timestamp_at, event, millis, rows


def test_active_devices(spark, landing):
    rng = Random(1)
    activities = [
        ("patch", day, rng.randrange(30_000))
        for day in (0, 1, 6, 7)
        for _ in range(9000)
    ]
    activities += [("job", 0, 5), ("job", 0, 5), ("job", 20, 5)]
    events = [
        event("e", day, category=category, device_id=device_id)
        for category, day, device_id in activities
    ]
    landing.add(
        "activity_logs",
        *events,
        event("x", 3, device_id=None),
        event("y", date_s=10**13),
    )

    active = defaultdict(set)
    for category, day, device_id in activities:
        active[category, timestamp_at(day).date()].add(device_id)
    estimates = rows(approx_active_devices(spark, landing.path))
    assert [row[:2] for row in estimates] == sorted(active)
    for category, day, daily, weekly in estimates:
        weekly_ids = set().union(
            *(active[category, day - timedelta(lag)] for lag in range(7))
        )
        assert (daily, weekly) == pytest.approx(
            (len(active[category, day]), len(weekly_ids)), rel=0.03
        )


def test_install_time_quantiles(spark, landing):
    rng = Random(2)
    durations = {
        "wide": [int(rng.lognormvariate(12, 1.5)) for _ in range(20_000)],
        "tied": [60_000] * 50 + [0, 10**8],
        "single": [90_000],
    }

    def make_install(event_id: str, patch: str | None, duration_ms: int) -> dict:
        times = {
            "patch_install_start": millis(),
            "patch_install_end": millis() + duration_ms,
        }
        details = {
            f"patch_activity.{k}": v for k, v in {"patch_uid": patch, **times}.items()
        }
        return event(event_id, details=details)

    events = [
        make_install(f"{p}{n}", p, ms)
        for p in durations
        for n, ms in enumerate(durations[p])
    ]
    landing.add(
        "activity_logs",
        *events,
        events[0],
        make_install("x", "tied", -1),
        make_install("y", None, 5),
    )

    estimates = rows(approx_install_time_quantiles(spark, landing.path))
    assert {row[0]: row[1] for row in estimates} == {
        p: len(durations[p]) for p in durations
    }
    for patch, count, *quantiles in estimates:
        minutes = sorted(ms / 60_000 for ms in durations[patch])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = floor((probability - 0.002) * count)
            high = ceil((probability + 0.002) * count)
            assert minutes[max(low, 1) - 1] <= estimate <= minutes[min(high, count - 1)]


def test_noisy_devices(spark, landing):
    event_counts = Counter(
        {1: 10_000, 2: 300, 3: 149} | dict.fromkeys(range(100, 19_651), 1)
    )
    assert event_counts.total() == 30_000
    device_ids = Random(3).sample(list(event_counts.elements()), event_counts.total())
    for batch in range(3):
        landing.add(
            "activity_logs",
            *[event("e", device_id=device_id) for device_id in device_ids[batch::3]],
        )
    landing.add("activity_logs", event("x", device_id=None), event("y", 1, device_id=3))

    assert rows(approx_noisy_devices(spark, landing.path)) == [
        (timestamp_at(), 1, pytest.approx(10_000, abs=30), 30_000),
        (timestamp_at(), 2, pytest.approx(300, abs=30), 30_000),
        (timestamp_at(1), 3, 1, 1),
    ]
