"""Reconciliation of landed patch events against the patch dashboard's mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, max_by

from fleetloom.functions.times import DEFAULT_AS_OF
from fleetloom.marts.patch_events import LABELS, PATCH_EVENT_MART
from fleetloom.operators.joins import skew_join
from fleetloom.plans.marts import load_staged_rows
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.arrivals import compute_listing_digest
from fleetloom.sources.landing import read_landed
from fleetloom.staging.activity import with_activity_date

_OUTCOME_SQL = """CASE
    WHEN NOT is_dated THEN 'undated'
    WHEN staged_at IS NULL THEN 'late'
    WHEN device_uid IS NULL THEN 'no_device_uid'
    WHEN device_rows IS NULL THEN 'unknown_device'
    WHEN mart_rows = 0 THEN 'no_lifecycle_row'
    ELSE 'kept' END"""


def reconcile_patch_mart(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Report how many mart rows each landed patch event produced, or why it was dropped.

    ``outcome`` is the first drop reason that applies: 'undated', 'late' for every pull's lookback,
    'no_device_uid', 'unknown_device', or 'no_lifecycle_row' for the device's build; else 'kept'.
    A mart written by another job is audited as is, so run this right after a refresh. Otherwise,
    this job builds the mart and rebuilds it whenever the landed files change.
    """
    target = Warehouse(spark, warehouse)
    table = target.table(PATCH_EVENT_MART.table)
    feeds = [feed for job in PATCH_EVENT_MART.inputs for feed in job.inputs]
    input_fingerprint = {"landed": compute_listing_digest(spark, landing, feeds)}
    if not table.exists() or table.progress() not in ({}, input_fingerprint):
        with target.run() as ledger:
            PATCH_EVENT_MART.run(
                landing, target, ledger, as_of, progress=input_fingerprint
            )
    staged, devices = (
        load_staged_rows(job, landing, target) for job in PATCH_EVENT_MART.inputs[:2]
    )
    logs = read_landed(spark, landing, "activity_logs")
    mart = table.read().withColumnRenamed(LABELS["activity_id"], "activity_id")
    return reconcile_patch_events(logs, staged, devices, mart)


def reconcile_patch_events(
    logs: DataFrame, staged: DataFrame, devices: DataFrame, mart: DataFrame
) -> DataFrame:
    """Trace the patch events in ``logs`` through ``staged`` into ``mart``.

    The three are unioned and grouped by event ID, so partial aggregation reduces duplicates before
    the shuffle.
    """
    landed_events = with_activity_date(logs.filter("category = 'patch'"))
    events = (
        landed_events.selectExpr("id", "activity_date IS NOT NULL AS is_dated")
        .unionByName(
            staged.select("id", "pulled_at", "device_uid"), allowMissingColumns=True
        )
        .unionByName(
            mart.selectExpr("activity_id AS id", "1 AS in_mart"),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(
            bool_or("is_dated").alias("is_dated"),
            F.max("pulled_at").alias("staged_at"),
            max_by("device_uid", "pulled_at").alias("device_uid"),
            count("in_mart").alias("mart_rows"),
        )
        .filter("is_dated IS NOT NULL")
    )
    device_row_counts = devices.groupBy("uid").count().toDF("device_uid", "device_rows")
    return skew_join(events, device_row_counts, ["device_uid"], "left").selectExpr(
        "id AS activity_id",
        "device_uid",
        "zeroifnull(device_rows) AS device_rows",
        "mart_rows",
        f"{_OUTCOME_SQL} AS outcome",
    )
