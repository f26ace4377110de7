"""Tests for the manifest of ingested files and snapshot row count metadata."""

import os
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetloom.cli import show_snapshots
from fleetloom.history.archives import update_archive
from fleetloom.location import Location
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.sinks import compaction
from fleetloom.sinks.tables import Table
from fleetloom.sources import arrivals
from fleetloom.staging.accounts import ACCOUNT, stage_account
from tests.support.faults import Stopped, failing, files_below, corrupt_files
from tests.support.landing import timestamp_at, event, make_page, rows


def test_driver_overhead_does_not_grow_with_ingested_file_count(spark, landing, run):
    def measure_incremental_load(day: int) -> tuple[int, int, int]:
        """Load one new pull; return total checkpointed plan size, rows collected and files read."""
        landing.add("account_pages", make_page({"name": "new"}, day))
        df_class = type(spark.range(0))
        plan_sizes = []
        collected = []
        checkpoint = df_class.checkpoint
        collect = df_class.collect

        def checkpoint_spy(df):
            plan_json = df._jdf.queryExecution().analyzed().toJSON()
            plan_sizes.append(plan_json.count('"class"') + plan_json.count(".parquet"))
            return checkpoint(df)

        def collect_spy(df):
            collected.append(collect(df))
            return collected[-1]

        read_patch = patch.object(
            Location, "read_text", autospec=True, side_effect=Location.read_text
        )
        with patch.multiple(
            df_class, checkpoint=checkpoint_spy, collect=collect_spy
        ), read_patch as read_spy:
            run(stage_account)
        return sum(plan_sizes), sum(map(len, collected)), read_spy.call_count

    def ingest_files(file_count: int, day: int) -> None:
        source_file = landing.add("account_pages", make_page({"name": "old"}, day))
        for index in range(file_count - 1):
            os.link(source_file, source_file.with_name(f"copy-{day}-{index}.parquet"))
        run(stage_account)

    next(Path(landing.path, "account_pages.parquet").iterdir()).unlink()
    ingest_files(10, day=0)
    baseline = measure_incremental_load(1)
    ingest_files(500, day=2)
    assert measure_incremental_load(3) == baseline
    assert run(stage_account).count() == 512


def test_refresh_counts_rows_without_reading_old_files_or_snapshots(
    spark, landing, warehouse, run
):
    def refresh_and_count(hour: int) -> list[tuple]:
        summary_df = run(
            refresh_warehouse, only="stage_account", clock=timestamp_at(hours=hour)
        )
        return rows(summary_df, "status_code", "row_count")

    pages = [
        make_page({}),
        make_page({}),
        make_page({}, 1),
        make_page(None, 2, http_status=500),
    ]
    old_file = landing.add("account_pages", *pages)
    assert refresh_and_count(0) == [(200, 3)]
    corrupt_files(old_file, *Path(warehouse.root.path, "snapshots/rmm").rglob("part-*"))
    landing.add("account_pages", make_page({}, 3))
    assert refresh_and_count(1) == [(200, 4)]
    assert rows(
        show_snapshots(spark, warehouse.root.path), "pulled_at", "row_count"
    ) == [(timestamp_at(day), count) for day, count in enumerate([2, 1, 0, 1])]


@pytest.mark.parametrize("most_named", [arrivals.MAX_NAMED_FILES, 1])
def test_ingests_file_names_with_special_characters_and_compacts_manifest(
    landing, warehouse, run, most_named
):
    with patch.object(arrivals, "MAX_NAMED_FILES", most_named):
        with patch.object(compaction, "_FOLDERS_PER_BUNDLE", 2):
            for day in range(2):
                for name in ("a [1]", "b{%20}*"):
                    file = landing.add("account_pages", make_page({"name": name}, day))
                    file.rename(file.with_name(f"{name} {day}.parquet"))
                assert run(stage_account).count() == 2 * (day + 1)
    location = warehouse.snapshots(ACCOUNT.source).manifest
    assert len(Table(location, None, []).folders()) == 1
    files_before = files_below(f"{warehouse.root.path}/snapshots")
    run(stage_account)
    assert files_below(f"{warehouse.root.path}/snapshots") == files_before


def test_large_incremental_load_skips_already_ingested_files(landing, warehouse):
    def load() -> int:
        table = update_archive(
            landing.path, warehouse, warehouse.ledger(), "activity_logs"
        )
        return table.read().count()

    next(Path(landing.path, "activity_logs.parquet").iterdir()).unlink()
    old_file = landing.add("activity_logs", event("old"))
    load()
    corrupt_files(old_file)
    for name in "ab":
        landing.add("activity_logs", event(name, 1))
    with patch.object(arrivals, "MAX_NAMED_FILES", 1):
        assert load() == 3


def test_rows_from_expired_files_are_retained_when_manifest_is_missing(
    landing, warehouse, run
):
    expired_file = landing.add("account_pages", make_page({"name": "expired"}))
    landing.add("account_pages", make_page({"name": "present"}))
    run(stage_account)
    expired_file.unlink()
    shutil.rmtree(warehouse.snapshots(ACCOUNT.source).manifest.path)
    assert rows(run(stage_account), "name") == [("expired",), ("present",)]


def test_repeatedly_interrupted_loads_ingest_rows_exactly_once(landing, warehouse):
    def load(max_commits: int) -> None:
        with failing(
            Table,
            "append",
            lambda table, *_: table.filing and table.version() >= max_commits,
        ):
            update_archive(landing.path, warehouse, warehouse.ledger(), "activity_logs")

    for days, max_commits in [((4, 5), 1), ((6,), 1), ((0, 3), 2)]:
        landing.add("activity_logs", *[event(f"{day}", day) for day in days])
        with pytest.raises(Stopped):
            load(max_commits)
    load(99)
    assert rows(warehouse.table("archive.activity_logs").read(), "id") == list(
        zip("03456")
    )
