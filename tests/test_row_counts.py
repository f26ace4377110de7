"""Tests for counting stored rows without rescanning the data."""

from unittest.mock import patch

from fleetloom.plans import staging
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.sinks.footers import count_rows_in_folders
from fleetloom.sinks.snapshots import Source
from tests.support.faults import failing, rows_below
from tests.support.landing import timestamp_at, make_page, rows, epoch_seconds_at
from tests.test_plans import explain_plan


def run_and_capture_plan(spark, action) -> tuple:
    """Run ``action`` and return its result and the query plan of the last collected DataFrame."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as mock_collect:
        return action(), explain_plan(mock_collect.call_args.args[0])


def test_mart_refresh_avoids_count_action_and_finds_backlog_once(
    spark, landing, warehouse, run
):
    def refresh(hour: int) -> list[tuple]:
        summary_df = run(
            refresh_warehouse, only="mart_devices", clock=timestamp_at(hours=hour)
        )
        return rows(summary_df, "job_name", "status_code", "row_count")

    assert refresh(0)[0] == ("mart_devices", 200, 0)
    expiring_file = landing.add(
        "device_pages", make_page({"devices": [{"uid": "expired"}]})
    )
    refresh(1)
    expiring_file.unlink()
    landing.add(
        "device_pages", make_page({"devices": [{"uid": "a"}, {"uid": "a"}, {}]}, 1)
    )
    with patch.object(
        staging, "find_backlog", wraps=staging.find_backlog
    ) as mock_find_backlog:
        with failing(type(spark.range(0)), "count", lambda *_: True):
            assert refresh(2)[0] == ("mart_devices", 200, 3)
    assert mock_find_backlog.call_count == 1
    assert rows(warehouse.table("marts.devices").read(), "UID") == [
        (None,),
        ("a",),
        ("a",),
    ]


def test_draft_row_counts_per_pull_use_parquet_footers(spark, warehouse):
    timestamps = [
        timestamp_at(),
        timestamp_at(),
        timestamp_at(milliseconds=5),
        timestamp_at(-30_000),
    ]
    input_df = spark.createDataFrame(
        zip([None] * 4, timestamps), "text string, pulled_at timestamp"
    )
    snapshots = warehouse.snapshots(Source("a", "b"))
    expected = {epoch_seconds_at(): 3, epoch_seconds_at(-30_000): 1}
    draft = snapshots.draft(input_df, expected)
    counts, plan = run_and_capture_plan(spark, lambda: snapshots.row_counts(draft))
    assert counts == expected
    assert "PushedAggregation: [COUNT(*)]" in plan


def test_footer_counts_handle_superseded_versions_nulls_duplicates_and_empty_folders(
    spark, warehouse
):
    table = warehouse.table("test.notes")
    folder_groups = {"nothing": []}
    for num_rows in (0, 5, 7):
        table.replace(spark.range(0, num_rows, 1, 3).selectExpr("string(NULL) AS note"))
        folder_groups[f"{num_rows} rows"] = table.folders()
    folder_groups["all"], conf_before = (
        table.folders() + table.superseded(),
        spark.conf.getAll,
    )
    counts, plan = run_and_capture_plan(
        spark, lambda: count_rows_in_folders(spark, folder_groups)
    )
    assert counts == {"nothing": 0, "0 rows": 0, "5 rows": 5, "7 rows": 7, "all": 12}
    assert counts["all"] == rows_below(table.location.path)
    assert (
        "PushedAggregation: [COUNT(*)]" in plan and "PushedAggregation: []" not in plan
    )
    assert spark.conf.getAll == conf_before
