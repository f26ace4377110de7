"""Tests for verifying compaction without rescanning the original files, using injected faults."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from fleetloom.sinks.compaction import compact
from tests.support.landing import timestamp_at, rows

SCHEMA = "key string, note string, seen timestamp, parts array<struct<n: int>>, tags map<int, int>"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    ("a", None, timestamp_at(microseconds=1), [(1,), None], {1: None}),
    (None, "a", timestamp_at(-30_000), [], {}),
]


@pytest.fixture
def table(spark, warehouse):
    edge_case_table = warehouse.table("test.odd")
    for _ in range(2):
        edge_case_table.append(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA))
    return edge_case_table


def test_verification_reads_only_new_files_and_handles_nulls_and_duplicates(table):
    original_rows = rows(table.read())
    df_class = type(table.read())
    with patch.object(
        df_class, "agg", autospec=True, side_effect=df_class.agg
    ) as agg_spy:
        assert compact(table) == 6
    [agg_call] = agg_spy.call_args_list
    assert agg_call.args[0].inputFiles() == table.read().inputFiles()
    assert rows(table.read()) == original_rows


@pytest.mark.parametrize(
    "fault",
    [
        lambda df: df.withColumns({"key": col("note"), "note": col("key")}),
        lambda df: df.filter("key IS NULL"),
        lambda df: df.coalesce(1).limit(2),
    ],
    ids=["values swapped", "rows lost", "read cut short"],
)
def test_failed_verification_preserves_original_files(table, fault):
    original_folders = table.folders()
    with patch.object(type(table.read()), "repartitionById", lambda df, *_: fault(df)):
        with pytest.raises(RuntimeError, match="same rows"):
            compact(table)
    assert table.folders() == original_folders


def test_verification_passes_when_input_is_scanned_twice(table):
    original_rows = rows(table.read())
    df_class = type(table.read())
    with patch.object(
        df_class, "repartitionById", lambda df, *_: df.repartitionByRange(2, "key")
    ):
        assert compact(table) == 6
    assert len(table.folders()) == 1 and rows(table.read()) == original_rows


def test_compacts_empty_files(spark, warehouse):
    table = warehouse.table("test.empty")
    table.replace(spark.range(0))
    spark.range(0).write.parquet(table.folders()[0], mode="append")
    assert compact(table) == 0
    assert len(table.read().inputFiles()) == 1 and table.read().isEmpty()
