"""Tests for compacting the ledger into date-partitioned Parquet files."""

from pathlib import Path

import pytest

from fleetloom.location import Location
from tests.support.faults import Stopped, failing, corrupt_files
from tests.support.landing import timestamp_at, rows


def record(ledger, *step_names: str) -> None:
    for index, name in enumerate(step_names):
        with ledger.step("job", name) as step:
            step.row_count = index


def list_data_files(warehouse) -> list[Path]:
    paths = Path(warehouse.root.path, "ledger").rglob("[!._]*")
    return sorted(path for path in paths if path.is_file())


def test_completed_run_compacts_to_one_file_and_reads_prune_by_date(warehouse):
    for clock in (
        timestamp_at(0, hours=23),
        timestamp_at(1),
        timestamp_at(1, hours=23),
        timestamp_at(2),
    ):
        with warehouse.run(clock) as ledger:
            record(ledger, "first", "second", "third")
    first, *middle, last = list_data_files(warehouse)
    assert [file.suffix for file in (first, *middle, last)] == [".parquet"] * 4
    assert warehouse.ledger_entries().count() == 12

    corrupt_files(first, last)
    day_df = warehouse.ledger_entries(timestamp_at(1).date(), timestamp_at(1).date())
    assert rows(day_df.filter("step = 'third'"), "run_clock", "row_count") == [
        (timestamp_at(1), 2),
        (timestamp_at(1, hours=23), 2),
    ]
    assert warehouse.ledger(timestamp_at(1)).read().count() == 3


def test_entries_appear_exactly_once_after_failures_before_or_during_compaction(
    warehouse,
):
    record(warehouse.ledger(timestamp_at()), "killed")
    with failing(Location, "remove", lambda *_: True), pytest.raises(Stopped):
        with warehouse.run(timestamp_at()) as ledger:
            record(ledger, "half rolled up")
    previous_files = list_data_files(warehouse)
    with warehouse.run(timestamp_at()) as ledger:
        record(ledger, "finished")
    assert rows(ledger.read(), "step") == [
        ("finished",),
        ("half rolled up",),
        ("killed",),
    ]
    assert set(previous_files) < set(list_data_files(warehouse))
