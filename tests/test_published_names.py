"""Tests for published catalog views and reporting of stale table copies."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from fleetloom.cli import run_sql, show_old_copies
from fleetloom.functions.times import DEFAULT_CLOCK
from fleetloom.plans.published import publish_warehouse_catalog
from fleetloom.plans.refresh import refresh_warehouse
from fleetloom.sinks import views
from fleetloom.sinks.publish import open_warehouse, publish_to_catalog
from fleetloom.sinks.retention import list_stale_copies
from fleetloom.sinks.tables import PartitionSpec
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.schemas import LANDED_SCHEMAS
from tests.support.compare import describe_first_difference, compute_expected_rows
from tests.support.faults import Stopped, failing
from tests.support.landing import timestamp_at, feed, rows


def test_repeated_refreshes_publish_expected_data_and_leave_no_stale_copies(
    spark, sample_data, warehouse, tmp_path
):
    landing_path = f"{sample_data}/sf0.001"
    for table in LANDED_SCHEMAS:
        all_pulls = pq.read_table(f"{landing_path}/{table}.parquet")
        earlier_pulls = all_pulls.filter(pc.field("pulled_at") < DEFAULT_CLOCK)
        pq.write_table(earlier_pulls, tmp_path / f"{table}.parquet")
    audit_df = publish_warehouse_catalog(
        spark, landing_path, warehouse.root.path, prefix="audited_"
    )
    for refresh_no, input_path in enumerate(
        [tmp_path, landing_path, landing_path], start=1
    ):
        tables_df = audit_df.filter(audit_df.refresh_no == refresh_no).drop(
            "refresh_no", "table_name"
        )
        assert (
            describe_first_difference(
                tables_df.toArrow(),
                compute_expected_rows("published_tables", input_path),
            )
            == ""
        )

    names = {name for (name,) in rows(audit_df, "table_name")}
    assert len(names) == 11
    for name in names:
        table = warehouse.table(name.removeprefix("audited_"))
        assert spark.table(name).dtypes == table.read().dtypes and table.version() > 1
    assert show_old_copies(spark, warehouse.root.path).isEmpty()
    assert not (warehouse.root / "snapshots/_superseded").exists()


def test_view_reflects_partitioned_writes_and_schema_evolution(spark, warehouse):
    def open_table():
        return Warehouse(spark, warehouse.root.path).table(
            "test.odd", PartitionSpec(col("id") % 2)
        )

    open_table().replace(spark.range(0))
    publish_to_catalog(warehouse, "test.odd", "named.numbers")
    spark.sql(
        "CREATE OR REPLACE VIEW my_total AS SELECT sum(id) AS total FROM named.numbers"
    )
    assert rows(spark.table("my_total")) == [(None,)]
    open_table().append(spark.range(2))
    open_table().append(spark.range(7, 8).withColumn("Note (a.b)", lit("new")))
    open_table().append(spark.range(0).withColumn("unfilled", array(lit(1))))
    assert rows(spark.table("named.numbers")) == rows(open_table().read())
    assert rows(spark.table("my_total")) == [(8,)]


def test_view_merges_deltas_and_is_restored_in_new_session(spark, warehouse):
    table = warehouse.keyed_table("test.keyed")
    table.upsert(spark.range(3).withColumn("note", lit("old")), ["id"])
    publish_to_catalog(warehouse, "test.keyed")
    table.upsert(
        spark.range(2).withColumn("note", lit("new")), ["id"], removed="id = 0"
    )
    spark.sql("DROP VIEW test.keyed")
    result_df = run_sql(
        spark.newSession(), warehouse.root.path, "SELECT * FROM test.keyed"
    )
    assert rows(result_df) == [(1, "new"), (2, "old")]


def test_view_keeps_previous_rows_after_failed_or_interrupted_replace(spark, warehouse):
    table = warehouse.table("test.steady")
    table.replace(spark.range(1))
    publish_to_catalog(warehouse, "test.steady")
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('halfway')) AS id")
        )
    with failing(views, "_show", lambda *_: True), pytest.raises(Stopped):
        table.replace(spark.range(5, 6))
    assert rows(spark.table("test.steady")) == [(0,)]
    open_warehouse(spark, warehouse.root.path)
    assert rows(spark.table("test.steady")) == [(5,)]


def test_each_refresh_reports_stale_file_count_and_size(spark, landing, warehouse, run):
    landing.add("lifecycle_feeds", feed("windows", [{"cycle": "1"}]))
    table, superseded = warehouse.table("staging.os_lifecycle"), []
    for hour in range(5):
        summary_df = run(
            refresh_warehouse, only="stage_os_lifecycle", clock=timestamp_at(hours=hour)
        )
        files = [
            file for folder in superseded for file in Path(folder).glob("[p_][aS]*")
        ]
        size = sum(file.stat().st_size for file in files)
        expected_suffix = (
            f"{hour} folders, {len(files)} files, {size} bytes" if hour else "Success"
        )
        assert summary_df.first().message.endswith(expected_suffix)
        superseded += table.folders()

    assert show_old_copies(spark, warehouse.root.path, timedelta(hours=1)).isEmpty()
    shutil.rmtree(superseded[0])
    stale_copies_df = show_old_copies(spark, warehouse.root.path)
    assert rows(stale_copies_df, "folder") == sorted(zip(superseded[1:4]))
    with failing(type(table.location), "size", lambda *_: True):
        assert len(list_stale_copies(table)) == 3
