"""Tests for stored tables, snapshots, the ledger and publishing."""

from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from fleetloom.operators.dedupe import latest_per_key
from fleetloom.session import materialize, get_checkpoint_dir
from fleetloom.sinks.compaction import compact, get_file_stats
from fleetloom.sinks.publish import publish_to_catalog, publish_to_database
from fleetloom.sinks.snapshots import FILE_TYPES, SnapshotReceipt, Source
from fleetloom.sinks.tables import PartitionSpec
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from tests.support.faults import files_below
from tests.support.landing import timestamp_at, device, rows, epoch_seconds_at

SOURCE = Source("vendor", "things")


def test_failed_write_preserves_existing_table(spark, warehouse):
    table = warehouse.table("test.numbers")
    assert table.replace(spark.range(3), {"step": 1}) == 3
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('halfway')) AS id")
        )
    assert rows(table.read()) == [(0,), (1,), (2,)]
    assert table.progress() == {"step": 1}


def test_table_can_be_replaced_from_itself_without_deleting_files(spark, warehouse):
    table = warehouse.table("test.numbers")
    table.replace(spark.range(2))
    old_files = files_below(table.location.path)
    old_folders = table.folders()
    old_df = table.read()
    table.replace(old_df.selectExpr("id + 10 AS id"))
    assert rows(table.read()) == [(10,), (11,)]
    assert rows(old_df) == [(0,), (1,)]
    assert old_files.items() <= files_below(table.location.path).items()
    assert table.superseded() == old_folders


def test_empty_appends_add_no_folders_to_read(spark, warehouse):
    table = warehouse.table("test.numbers")
    for num_rows in (2, 0, 0):
        table.append(spark.range(num_rows), {"size": num_rows})
    assert (len(table.folders()), table.progress()) == (1, {"size": 0})
    assert table.read().count() == 2


def test_merge_rewrites_only_partitions_with_matching_keys(spark, warehouse):
    day1 = date(2025, 6, 1)
    day2 = date(2025, 6, 2)
    day3 = date(2025, 6, 3)
    table = warehouse.table("test.things", PartitionSpec(col("day")))
    existing_rows = [("a", 1, day1), ("b", 1, day2), ("c", 1, day2), ("d", 1, None)]
    table.replace(
        spark.createDataFrame(existing_rows, "key string, version int, day date")
    )
    folders_before = set(table.folders())
    incoming_df = spark.createDataFrame(
        [("b", 2, day3, "moved"), ("d", 0, None, "old")],
        "key string, version int, day date, note string",
    )
    table.merge(
        incoming_df,
        ["key"],
        lambda combined_df: latest_per_key(combined_df, ["key"], ["version"]),
    )
    assert rows(table.read()) == [
        ("a", 1, day1, None),
        ("b", 2, day3, "moved"),
        ("c", 1, day2, None),
        ("d", 1, None, None),
    ]
    assert [Path(folder).name for folder in folders_before & set(table.folders())] == [
        "filed_on=2025-06-01"
    ]
    assert set(table.superseded()) == folders_before - set(table.folders())


@pytest.mark.parametrize(("by_day", "folders"), [(False, 1), (True, 3)])
def test_compaction_leaves_one_folder_per_partition_and_preserves_rows(
    spark, warehouse, by_day, folders
):
    table = warehouse.table("test.days", PartitionSpec(col("day")) if by_day else None)
    for batch, days in enumerate([(1, None), (1, 2), (1, None)]):
        batch_rows = [(batch, day and date(2025, 6, day)) for day in days]
        table.append(
            spark.createDataFrame(batch_rows, "batch int, day date"), {"batch": batch}
        )
    rows_before = rows(table.read())
    compact(warehouse.table("test.days"))
    assert (len(table.folders()), table.progress()) == (folders, {"batch": 2})
    assert rows(table.read()) == rows_before and compact(table) == 0
    assert not by_day or table.read_from(date(2025, 6, 2)).count() == 3


def test_compaction_respects_target_file_size_and_aborts_on_row_mismatch(
    spark, warehouse
):
    table = warehouse.table("test.texts")
    table.append(
        spark.range(0, 30_000, 1, 12).selectExpr("sha2(string(id), 256) AS text")
    )
    folders_before = table.folders()
    with patch.object(
        type(table.read()), "repartitionById", lambda df, *_: df.limit(5)
    ):
        with pytest.raises(RuntimeError, match="same rows"):
            compact(table)
    assert table.folders() == folders_before
    [(_, size_bytes)] = get_file_stats(spark, folders_before).values()
    assert compact(table, size_bytes / 2**20 / 2.5) == 30_000
    assert get_file_stats(spark, table.folders())[""][0] == 3


def test_job_deletes_only_its_own_superseded_folders(spark, warehouse):
    Warehouse(spark, warehouse.root.path).table("test.numbers").replace(spark.range(1))
    table = warehouse.table("test.numbers")
    previous_job_folders = table.folders()
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert table.free_superseded() == previous_job_folders
    assert len(table.location.names("write-*")) == 2 and table.read().count() == 4


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    table = warehouse.table("test.numbers")
    table.replace(spark.range(1))

    def simulate_concurrent_write(combined_df):
        table.replace(spark.range(5, 6))
        return combined_df

    with pytest.raises(FileExistsError):
        table.merge(spark.range(1), ["id"], simulate_concurrent_write)
    assert rows(table.read()) == [(5,)]


@pytest.mark.parametrize(
    "name", ["devices", "marts.../../etc", "a.b.c", "marts._hidden"]
)
def test_rejects_invalid_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table(name)


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_snapshot_round_trip_is_lossless(spark, warehouse, file_type):
    rng = Random(3)
    fragments = [*",\"\\\n\r\t #'\0é😀", "\r\n", "null", '""', chr(0xFEFF), chr(0x2028)]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=4)) for _ in range(2000)),
        None,
    ]
    timestamps = [timestamp_at(microseconds=1), timestamp_at(-126_000), None]
    input_df = spark.createDataFrame(
        [
            (text, timestamp_at(n % 2, hours=15), timestamps[n % 3], text)
            for n, text in enumerate(texts)
        ],
        "text string, pulled_at timestamp, seen timestamp, again string",
    )
    snapshots = warehouse.snapshots(SOURCE, file_type)
    counts = {epoch_seconds_at(day, hours=15): len(texts[day::2]) for day in (0, 1)}
    receipts = {
        pull: SnapshotReceipt("recipe", 7, count) for pull, count in counts.items()
    }
    draft = snapshots.draft(input_df, receipts)
    assert snapshots.row_counts(draft) == counts
    assert snapshots.publish(draft, receipts) == len(texts)
    assert snapshots.receipts() == receipts
    assert rows(snapshots.read(input_df.schema)) == rows(input_df)
    path = (
        f"vendor/things/api/2025/06/02/api_2025_06_02_150000_vendor_things.{file_type}"
    )
    assert snapshots.path(epoch_seconds_at(1, hours=15)) == path
    assert (warehouse.root / "snapshots" / path).exists()


def test_ledger_records_and_reraises_failures(warehouse):
    ledger = warehouse.ledger(timestamp_at())
    with ledger.step("job", "first") as step:
        step.row_count = 3
    with pytest.raises(KeyError), ledger.step("job", "second"):
        raise KeyError("gone")
    assert rows(warehouse.ledger_entries().drop("inputs", "recorded_at")) == [
        (timestamp_at(), "job", "first", 200, 3, "Success"),
        (timestamp_at(), "job", "second", 500, None, "KeyError: 'gone'"),
    ]


def test_republishing_updates_catalog_view(spark, warehouse):
    for value in (1, 2):
        warehouse.table("marts.shown").replace(
            spark.range(1).select(lit(value).alias("A (b)"))
        )
        publish_to_catalog(warehouse, "marts.shown")
        assert spark.table("marts.shown").first().asDict() == {"A (b)": value}


def test_publish_to_database_limits_connections(spark, warehouse):
    warehouse.table("marts.shown").replace(spark.range(1))
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        publish_to_database(warehouse, "marts.shown", "jdbc:made-up", connections=2)
    url, target, mode, options = mock_jdbc.call_args.args
    assert (url, target, mode) == ("jdbc:made-up", "marts.shown", "overwrite")
    assert (options["numPartitions"], options["truncate"]) == ("2", "true")


def test_materialized_dataframe_does_not_depend_on_source_or_executor_cache(
    spark, landing
):
    source_file = landing.add("device_snapshots", device("a"))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    materialized_df = materialize(
        read_landed(spark, landing.path, "device_snapshots").select("uid")
    )
    source_file.unlink()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert rows(materialized_df) == [("a",)]


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///scratch"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
