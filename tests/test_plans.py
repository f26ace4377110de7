"""Tests for physical plan properties that determine job scalability."""

import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext, redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fleetloom.functions.times import DEFAULT_AS_OF, HOUR
from fleetloom.learning.patches import learn_install_minutes, learn_patch_failure_risk
from fleetloom.learning.training import Predictor
from fleetloom.marts.patch_events import PATCH_EVENT_MART
from fleetloom.marts.timeline import device_timeline
from fleetloom.operators.costly import repartition_for_parsing
from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.nearby import count_events_in_window
from fleetloom.operators.numbering import add_row_numbers
from fleetloom.reports.availability import site_availability
from fleetloom.reports.devices import device_os_parse
from fleetloom.reports.patches import (
    maintenance_window_adherence,
    patch_events_point_in_time,
    patch_rollout_curve,
)
from fleetloom.session import (
    STATIC_BROADCAST_CONF,
    ADAPTIVE_BROADCAST_CONF,
    SAFE_DEFAULTS,
    apply_safeguards,
)
from fleetloom.sinks import tables
from fleetloom.sources.landing import filter_by_pulls, read_landed
from fleetloom.staging.activity import PATCH_ACTIVITY, flatten_activity, with_details
from fleetloom.staging.alerts import ALERTS
from tests.support.faults import session_settings
from tests.support.landing import rows


def explain_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        with redirect_stdout(buffer):
            df.explain()
    return buffer.getvalue()


def explain_all_plans(spark, build_df: Callable[[], DataFrame]) -> str:
    """Return the plans of all checkpointed intermediate DataFrames, followed by the final plan."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    with patch.object(
        df_class,
        "checkpoint",
        lambda df: plans.append(explain_plan(df)) or checkpoint(df),
    ):
        result_df = build_df()
    return "".join([*plans, explain_plan(result_df)])


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark):
    settings = {
        STATIC_BROADCAST_CONF: "-1",
        ADAPTIVE_BROADCAST_CONF: "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    }
    events_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    devices_df = latest_per_key(
        spark.range(9000).selectExpr("id DIV 2 AS key", "id"), ["key"], ["id"]
    )
    with session_settings(spark, settings):
        baseline_df = events_df.join(devices_df, "key")
        skew_join_df = skew_join(events_df, devices_df, ["key"])
        assert sorted(baseline_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in explain_plan(skew_join_df)
    assert "skew=true" not in explain_plan(baseline_df)


def test_broadcast_if_small_respects_size_threshold(spark):
    def explain_join(threshold: int) -> str:
        return explain_plan(
            skew_join(
                spark.range(99), broadcast_if_small(spark.range(99), threshold), ["id"]
            )
        )

    with session_settings(spark, {STATIC_BROADCAST_CONF: "-1"}):
        assert "BroadcastHashJoin" in explain_join(10_000)
        assert "Broadcast" not in explain_join(1_000)


@contextmanager
def misjudged_sizes(spark) -> Iterator[None]:
    """Set broadcast thresholds so that all estimated sizes qualify but no measured size does."""
    with session_settings(
        spark, {STATIC_BROADCAST_CONF: "1000PB", ADAPTIVE_BROADCAST_CONF: "-1"}
    ):
        with patch.object(broadcast_if_small, "__defaults__", (-1,)):
            yield


def test_large_join_side_is_not_broadcast_on_size_estimate(spark):
    with misjudged_sizes(spark):
        joined_df = skew_join(
            spark.range(9), broadcast_if_small(spark.range(99)), ["id"]
        )
        assert "Broadcast" not in explain_plan(joined_df)


def test_availability_records_and_running_totals_are_not_broadcast_on_size_estimate(
    spark, awkward
):
    with misjudged_sizes(spark):
        assert "Broadcast" not in explain_all_plans(
            spark, lambda: site_availability(spark, awkward)
        )


@pytest.mark.parametrize("job", [maintenance_window_adherence, device_timeline])
def test_events_and_devices_are_not_broadcast_on_size_estimate(spark, awkward, job):
    with misjudged_sizes(spark):
        assert "Broadcast" not in explain_all_plans(spark, lambda: job(spark, awkward))


def test_device_history_is_not_broadcast_on_size_estimate(spark, awkward):
    with misjudged_sizes(spark):
        assert "Broadcast" not in explain_plan(
            patch_events_point_in_time(spark, awkward)
        )


@pytest.mark.parametrize("job", [learn_patch_failure_risk, learn_install_minutes])
def test_patch_model_features_are_not_broadcast_on_size_estimate(spark, awkward, job):
    with misjudged_sizes(spark), patch.object(
        Predictor, "run", lambda _, examples, __: examples
    ):
        assert "Broadcast" not in explain_all_plans(spark, lambda: job(spark, awkward))


@pytest.mark.parametrize("shuffles", [0, 1])
def test_delete_shuffles_only_when_keys_exceed_broadcast_threshold(
    spark, warehouse, shuffles
):
    table = warehouse.table("test.days", tables.PartitionSpec(col("day")))
    stored_df = spark.range(40_000).selectExpr(
        "id",
        "nullif(id % 1000, 7) AS key",
        "date_from_unix_date(int(IF(key = 2, 9, nullif(id % 3, 0)))) AS day",
    )
    table.append(stored_df, {"step": 1})
    keys_df = spark.createDataFrame(
        [(2,), (5,), (5,), (96,), (None,), (-1,)], "key long"
    )
    with misjudged_sizes(spark) if shuffles else nullcontext():
        with patch.object(
            tables, "write_counted", wraps=tables.write_counted
        ) as write_spy:
            assert table.delete(keys_df) == 39_880
        for write_call in write_spy.call_args_list:
            operators = re.findall(
                r" (Exchange|Sort) ", explain_plan(write_call.args[0])
            )
            assert operators == ["Sort", "Exchange"] * 2 * shuffles
    assert rows(table.read()) == rows(
        stored_df.filter("key IS NULL OR key NOT IN (2, 5, 96)")
    )
    assert (write_spy.call_count, len(table.folders()), table.progress()) == (
        4,
        3,
        {"step": 1},
    )
    assert table.free_superseded() == []


def test_window_counts_preaggregate_events_before_explode(spark):
    anchors_df = spark.range(2).selectExpr(
        "'pc' AS key", "timestamp_seconds(id * 9) AS at"
    )
    burst_df = spark.range(1, 5001).selectExpr(
        "'pc' AS key", "timestamp_millis(id) AS at"
    )
    counts_df = count_events_in_window(anchors_df, burst_df, "key", "at", HOUR)
    assert "Aggregate" not in explain_plan(counts_df).partition("Union")[0]
    assert "partial_count" in explain_plan(counts_df).rpartition("Generate")[2]
    assert rows(counts_df, "events_before", "events_after") == [(0, 5000), (5000, 0)]


def test_deduplicates_and_parses_details_before_shuffle(spark, awkward):
    post_shuffle, _, pre_shuffle = explain_plan(
        patch_rollout_curve(spark, awkward)
    ).rpartition("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert "from_json" in pre_shuffle and "details" not in post_shuffle


def test_filtering_on_parsed_fields_does_not_reparse_json(spark, awkward):
    logs_df = flatten_activity(read_landed(spark, awkward, "activity_logs"))
    parsed_df = with_details(logs_df, "title", "success").filter(
        "success AND title LIKE 'Fix%'"
    )
    parsed_types = re.findall(
        r"StructField\(patch_update\.title,(\w+)", explain_plan(parsed_df)
    )
    assert sorted(parsed_types) == ["StringType", "VariantType"]


def test_alert_staging_scans_shuffles_and_parses_context_once(spark, awkward):
    plans = explain_all_plans(spark, lambda: ALERTS.rows(spark, awkward))
    assert [
        "alert_context" in read_schema
        for read_schema in re.findall("ReadSchema: .*", plans)
    ] == [False, True]
    assert plans.count("Exchange hashpartitioning(alert_uid") == 1
    assert plans.count("ArrayType(MapType(StringType,StringType") == 1


def test_patch_mart_shuffles_raw_events_once_and_parses_after_deduplication(
    spark, awkward
):
    def build_mart() -> DataFrame:
        inputs = [job.rows(spark, awkward) for job in PATCH_EVENT_MART.inputs]
        return PATCH_EVENT_MART.transform(*inputs, as_of=DEFAULT_AS_OF)

    plans = explain_all_plans(spark, build_mart)
    post_shuffle, pre_shuffle = plans.split("Exchange hashpartitioning(id#")
    assert len(re.findall("FileScan .*activity_logs", plans)) == 1
    assert post_shuffle.count("StructField(patch_update.title,StringType") == 1
    assert "patch_update.title" not in pre_shuffle
    _, sampled_plan = plans.split("Exchange rangepartitioning(activity_id#")
    assert "FileScan" not in sampled_plan and "from_json" not in sampled_plan


def test_category_and_pull_filters_are_pushed_down(spark, awkward):
    logs_df = filter_by_pulls(read_landed(spark, awkward, "activity_logs"), [1, 2])
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*), ReadSchema",
        explain_plan(PATCH_ACTIVITY.transform(logs_df)),
    )
    assert (
        "EqualTo(category,patch)" in pushed_filters and "In(pulled_at" in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (device_os_parse, "operating_system:string"),
        (maintenance_window_adherence, "site_uid:string,udf:struct<udf10:string>"),
    ],
)
def test_reports_prune_unused_device_columns(spark, awkward, job, read):
    assert f"ReadSchema: struct<pulled_at:timestamp,uid:string,{read}>" in explain_plan(
        job(spark, awkward)
    )


def test_row_numbering_avoids_single_partition_exchange(spark):
    assert "SinglePartition" not in explain_plan(
        add_row_numbers(spark.range(100), [desc("id")], "number")
    )


def test_repartition_for_parsing_skips_shuffle_with_enough_input_files(spark, landing):
    for _ in range(spark.sparkContext.defaultParallelism):
        landing.add("site_pages")
    assert "Exchange" not in explain_plan(
        repartition_for_parsing(read_landed(spark, landing.path, "site_pages"))
    )


def test_safeguards_respect_session_overrides_and_are_not_applied_on_read(
    spark, landing
):
    def get_conf_after(action, **overrides: str) -> dict:
        session = spark.newSession()
        with session_settings(session, overrides):
            action(session)
            return {key: session.conf.get(key, None) for key in SAFE_DEFAULTS}

    assert get_conf_after(apply_safeguards) == SAFE_DEFAULTS
    no_broadcasts = {STATIC_BROADCAST_CONF: "-1"}
    expected = SAFE_DEFAULTS | no_broadcasts | {ADAPTIVE_BROADCAST_CONF: None}
    assert get_conf_after(apply_safeguards, **no_broadcasts) == expected
    assert not any(
        get_conf_after(
            lambda session: read_landed(session, landing.path, "site_pages")
        ).values()
    )
