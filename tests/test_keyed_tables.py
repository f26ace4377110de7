"""Tests for keyed tables, which store upserts and deletes as deltas."""

from collections.abc import Iterable
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from fleetloom.operators.lookup import ROWS_PER_PAGE
from fleetloom.sinks.compaction import compact
from fleetloom.sinks.keyed import KeyedTable
from fleetloom.sinks.views import register_view
from tests.support.faults import (
    Stopped,
    failing,
    files_below,
    rows_below,
    session_settings,
)
from tests.support.landing import rows

CHANGES_SCHEMA = "key int, value int"


def lookup_with_scan_count(
    table: KeyedTable, keys: Iterable[tuple], schema: str
) -> tuple[set[int], int]:
    """Return the IDs matching ``keys`` and the number of rows scanned to find them."""
    spark = table.location.spark
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.look_up(spark.createDataFrame(keys, schema))
        ids = {row.id for row in matched_df.collect()}
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return ids, scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("size", [30_000, 300_000])
def test_lookup_scans_few_pages_regardless_of_table_size(spark, warehouse, size):
    table = warehouse.keyed_table("test.alerts")
    key_columns = ["site", "id"]
    alerts_df = spark.range(size).selectExpr(
        "reverse(string(nullif(id DIV 10, 0))) AS site", "id"
    )
    table.upsert(alerts_df, key_columns)
    table.upsert(
        alerts_df.filter("id IN (0, 1, 70, 71)"), key_columns, removed="id % 2 = 0"
    )
    site_numbers = range(0, 105, 7)
    sites = [str(site_no)[::-1] if site_no else None for site_no in site_numbers] + [
        "absent"
    ]
    expected = {
        10 * site_no + offset for site_no in site_numbers for offset in range(10)
    } - {0, 70}
    for _ in ("with a delta", "compacted"):
        ids, rows_scanned = lookup_with_scan_count(table, zip(sites), "site string")
        # A site's rows may span a page boundary.
        assert ids == expected and len(ids) <= rows_scanned <= 2 * ROWS_PER_PAGE * len(
            sites
        )
        compact(table)


def test_full_key_lookup_avoids_scanning_entire_skewed_site(spark, warehouse):
    table = warehouse.keyed_table("test.alerts")
    alerts_df = spark.range(45_000).selectExpr(
        "IF(id % 3 = 0, NULL, 'busy') AS site", "id"
    )
    table.upsert(alerts_df, ["site", "id"])
    # The last two keys pair an existing site with an ID from the other site.
    keys = [("busy", 1), ("busy", 40_000), (None, 30_000), (None, 20_000), ("busy", 9)]
    ids, rows_scanned = lookup_with_scan_count(table, keys, "site string, id long")
    assert ids == {1, 40_000, 30_000} and rows_scanned <= 2 * ROWS_PER_PAGE * len(keys)
    with pytest.raises(ValueError, match="first key column"):
        table.look_up(spark.range(1))


def test_view_returns_current_rows_and_ranks_only_deltas(spark, warehouse):
    table = warehouse.keyed_table("test.values")
    view_name = "keyed_test.values"

    def upsert_and_get_plan(changes: list[tuple]) -> str:
        table.upsert(
            spark.createDataFrame(changes, CHANGES_SCHEMA),
            ["key"],
            removed="value IS NULL",
        )
        register_view(table, view_name)
        assert rows(spark.table(view_name)) == rows(table.read())
        return spark.table(view_name)._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" not in upsert_and_get_plan(
        [(None, 0), (99, None), *[(key, 0) for key in range(20)]]
    )
    upsert_and_get_plan([(None, 1), (1, None), (2, 1), (50, 1)])
    plan = upsert_and_get_plan([(1, 2), (2, None), (3, None)])
    base_plan, _, delta_plan = plan.partition("Window")
    assert (
        "Exchange hashpartitioning" in delta_plan
        and "Exchange hashpartitioning" not in base_plan
    )
    assert rows(spark.table(view_name).filter("value > 0")) == [
        (None, 1),
        (1, 2),
        (50, 1),
    ]


def test_lookup_falls_back_to_join_when_keys_cannot_be_inlined(spark, warehouse):
    # One key is deliberately invalid UTF-8.
    site_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN string(X'FF') ELSE string(id) END AS site"
    )
    table = warehouse.keyed_table("test.alerts")
    alerts_df = spark.range(3000).selectExpr(site_expr, "id")
    table.upsert(alerts_df, ["site"])
    for key_count in (0, 2, 1000):
        matched_df = table.look_up(alerts_df.filter(col("id") < key_count))
        assert rows(matched_df, "id") == [(i,) for i in range(key_count)]


def test_random_upserts_and_deletes_match_reference_dict(spark, warehouse):
    rng = Random(1)
    table = warehouse.keyed_table("test.values")
    expected = {key: 0 for key in [None, *range(39)]}
    table.upsert(spark.createDataFrame(expected.items(), CHANGES_SCHEMA), ["key"])
    folder_counts = []
    for step, batch_size in enumerate([3] * 9 + [40, 40], start=1):
        keys = rng.sample([None, *range(44)], batch_size)
        changes = {key: rng.choice([step, None]) for key in keys}
        changes_df = spark.createDataFrame(changes.items(), CHANGES_SCHEMA)
        table.upsert(changes_df, ["key"], removed="value IS NULL")
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        actual = rows(warehouse.table("test.values").read())
        assert (dict(actual), len(actual)) == (expected, len(expected))
        folder_counts.append(len(table.folders()))
    assert folder_counts == [2, 3, 4, 5, 6, 7, 8, 2, 3, 4, 1]
    assert rows_below(table.folders()[0]) == len(expected)


def test_empty_upsert_adds_no_folder_and_new_column_defaults_to_null(spark, warehouse):
    table = warehouse.keyed_table("test.values")
    table.upsert(spark.range(2), ["id"], {"batch": 0})
    table.upsert(spark.range(0), ["id"], {"batch": 1})
    assert (len(table.folders()), table.progress()["batch"]) == (1, 1)
    table.upsert(spark.range(1, 3).selectExpr("id", "'new' AS note"), ["id"])
    assert rows(table.read()) == [(0, None), (1, "new"), (2, "new")]


def test_compaction_completes_interrupted_delta_merge_without_data_loss(
    spark, warehouse
):
    table = warehouse.keyed_table("test.values")
    with failing(KeyedTable, "fold", lambda *_: True), pytest.raises(Stopped):
        for step in range(3):
            table.upsert(
                spark.range(2).withColumn("step", lit(step)), ["id"], {"batch": step}
            )
    assert rows(table.read()) == [(0, 2), (1, 2)]
    assert compact(warehouse.table("test.values")) == 2
    assert rows(table.read()) == [(0, 2), (1, 2)]
    assert (len(table.folders()), table.progress()["batch"]) == (1, 2)


def test_rejects_writes_that_violate_key_constraints(spark, warehouse):
    warehouse.table("test.plain").replace(spark.range(1))
    warehouse.keyed_table("test.values").upsert(spark.range(1), ["id"])
    files_before = files_below(warehouse.root.path)
    with pytest.raises(ValueError, match="not written by key"):
        warehouse.keyed_table("test.plain").upsert(spark.range(1), ["id"])
    with pytest.raises(ValueError, match="keys are"):
        warehouse.keyed_table("test.values").upsert(
            spark.range(1).toDF("other"), ["other"]
        )
    with pytest.raises(TypeError, match="upsert"):
        warehouse.table("test.values").append(spark.range(1))
    assert files_below(warehouse.root.path) == files_before
