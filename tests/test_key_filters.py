"""Tests for Bloom filters and the indexed tables that use them for key lookups."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from fleetloom.operators.bloom import (
    KEYS_PER_BLOCK,
    build_bloom_filters,
    find_candidate_groups,
)
from fleetloom.session import materialize
from fleetloom.sinks import compaction
from fleetloom.sinks.compaction import compact
from fleetloom.sinks.tables import PartitionSpec
from fleetloom.streaming.repeats import make_dedup_append_handler
from tests.support.faults import corrupt_files
from tests.support.landing import rows


@pytest.fixture(scope="module")
def filters(spark):
    """Build 16 Bloom filters, where group n contains the 2**n IDs starting at 2**n."""
    keys = spark.range(1, 2**16).selectExpr("id", "length(bin(id)) - 1 AS size")
    return materialize(build_bloom_filters(keys, "size", ["id"]))


def get_candidate_groups(filters, keys) -> list[int]:
    return [group for (group,) in rows(find_candidate_groups(filters, "size", keys))]


@pytest.mark.parametrize("absent", [0, 50, 3000])
def test_single_key_matches_filter_of_any_size_among_absent_keys(
    spark, filters, absent
):
    present_keys_df = spark.range(0, 16, 3).selectExpr(
        "shiftleft(2L, int(id)) - 1 AS id"
    )
    assert get_candidate_groups(
        filters, present_keys_df.union(spark.range(-absent, 0))
    ) == [0, 3, 6, 9, 12, 15]


def test_bloom_filters_have_no_false_negatives(spark):
    stored_keys_df = spark.range(300 * 300).selectExpr("id DIV 300 AS size", "id")
    one_key_per_group_df = spark.range(300).selectExpr("id * 301 AS id")
    assert get_candidate_groups(
        build_bloom_filters(stored_keys_df, "size", ["id"]), one_key_per_group_df
    ) == list(range(300))


def test_many_absent_keys_return_only_groups_cheaper_to_scan(spark, filters):
    assert get_candidate_groups(filters, spark.range(-200_000, 0)) == list(range(12))
    assert get_candidate_groups(filters, spark.range(0)) == []
    assert filters.count() < 2**16 / KEYS_PER_BLOCK + 16


def test_indexed_table_reads_only_candidate_partitions(spark, warehouse):
    table = warehouse.indexed_table("test.days", PartitionSpec(col("day")))
    day = date_add(lit(date(2025, 6, 1)), expr("int(nullif(id DIV 100, 3))"))
    table.append(spark.range(400).withColumn("day", day))
    assert rows(table.unseen(spark.range(398, 402), ["id"])) == [(400,), (401,)]
    corrupt_files(
        *[folder for folder in table.folders() if not folder.endswith("06-02")]
    )
    lookup_keys_df = spark.range(150, 152).union(spark.range(1000, 1500))
    assert table.unseen(lookup_keys_df, ["id"]).count() == 500
    assert table.delete(lookup_keys_df) == 98


def test_keys_are_found_after_empty_write_type_widening_and_compaction(
    spark, warehouse
):
    table = warehouse.indexed_table("test.numbers")
    int_keys_df = spark.range(4).selectExpr("int(id) AS id")
    table.append(int_keys_df.limit(0))
    assert table.unseen(int_keys_df, ["id"]).count() == 4
    table.append(int_keys_df.filter("id < 2"))
    assert rows(table.unseen(int_keys_df, ["id"])) == [(2,), (3,)]
    table.append(spark.range(2, 3))
    assert rows(table.unseen(spark.range(4), ["id"])) == [(3,)]
    compact(table)
    assert rows(table.unseen(spark.range(4), ["id"])) == [(3,)]
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_tiered_compaction_preserves_deduplication_across_batches(spark, warehouse):
    table = warehouse.indexed_table("test.events")
    folder_counts = []
    with patch.object(compaction, "_FOLDERS_PER_BUNDLE", 2):
        for batch_id in (0, 1, 1, 2, 3, 4):
            events_df = spark.range(batch_id + 1).withColumn("pulled_at", lit(batch_id))
            make_dedup_append_handler(table)(events_df, batch_id)
            folder_counts.append(len(table.folders()))
    assert folder_counts == [1, 1, 1, 2, 1, 2]
    assert rows(table.read()) == [(i, i) for i in range(5)]
