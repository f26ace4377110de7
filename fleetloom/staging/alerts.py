"""Staging for the open and resolved alert feeds. An alert can appear in many pulls and both feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, upper

from fleetloom.functions.alerts import MISSING_PLACEHOLDER, response_actions_json
from fleetloom.functions.times import (
    SECOND,
    floor_timestamp,
    from_epoch_millis,
    to_micros,
    micros_between,
)
from fleetloom.operators.dedupe import Deduplicator, drop_copies, latest_per_key
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.json_fields import (
    epoch_millis,
    is_object,
    map_field,
    number,
    text,
    string_map_field,
    extract_json_fields,
)
from fleetloom.plans.staging import SnapshotJob
from fleetloom.session import materialize
from fleetloom.sinks.snapshots import Source
from fleetloom.sinks.tables import Table
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from fleetloom.staging.context_columns import (
    REGISTRY_TABLE,
    resolve_context_columns,
    with_context_columns,
)

# Sort order for the versions of an alert. Within a pull, 'resolved' sorts after 'open'.
VERSION_ORDER_COLUMNS = ["pulled_at", "feed", "page_no"]

RESOLVED_LOOKBACK = timedelta(days=5)

# The documented keys of an alert's context.
CONTEXT_FIELDS = {
    "sound": is_object(),
    "alert_class": text("@class"),
    "last_triggered": epoch_millis("lastTriggered"),
    "disk_name": text("diskName"),
    "total_volume": number("totalVolume"),
    "free_space": number("freeSpace"),
    "percentage": number("percentage"),
    "resource_type": text("type"),
    "service_name": text("serviceName"),
    "status": text("status"),
    "samples": string_map_field("samples"),
}

FIXED_COLUMNS = [
    "alert_uid",
    "pulled_at",
    "feed",
    "page_no",
    "account_uid",
    "priority",
    "diagnostics",
    "resolved",
    "resolved_by",
    "resolved_on",
    "muted",
    "ticket_number",
    "raised_at",
    "autoresolve_mins",
    "device_uid",
    "hostname",
    "site_uid",
    "site_name",
    "creates_ticket",
    "sends_emails",
    "alert_class",
    "last_triggered",
    "response_actions",
]

_LISTING_KEYS = ["account_uid", "pulled_at"]


def flatten_alerts(feed: DataFrame) -> DataFrame:
    """Flatten the source and monitor structs and convert epoch values to timestamps."""
    timestamp_columns = {
        name: from_epoch_millis(col(name)) for name in ("raised_at", "resolved_on")
    }
    return (
        feed.withColumnRenamed("timestamp_ms", "raised_at")
        .withColumns(timestamp_columns)
        .selectExpr("*", "alert_source_info.*", "alert_monitor_info.*")
        .drop("alert_source_info", "alert_monitor_info")
    )


def with_context(alerts: DataFrame, *field_names: str) -> DataFrame:
    """Add the requested ``CONTEXT_FIELDS`` as columns."""
    if not field_names:
        return alerts
    return extract_json_fields(
        alerts, "alert_context", {name: CONTEXT_FIELDS[name] for name in field_names}
    )


def with_context_map(alerts: DataFrame) -> DataFrame:
    """Add a ``context`` map with all keys, including undocumented ones; null if malformed."""
    return extract_json_fields(alerts, "alert_context", {"context": map_field()})


def read_latest_alerts(
    spark: SparkSession, landing: str, *context_fields: str
) -> DataFrame:
    """Read the latest version of each alert, flattened and with the requested ``CONTEXT_FIELDS``."""
    alerts = flatten_alerts(read_landed(spark, landing, "alert_feed"))
    return with_context(
        latest_per_key(alerts, ["alert_uid"], VERSION_ORDER_COLUMNS), *context_fields
    )


def summarize_resolved_pages(alerts: DataFrame) -> DataFrame:
    """Return the distinct alert count and latest alert time for each page of the resolved feed."""
    return (
        alerts.filter("feed = 'resolved'")
        .groupBy(*_LISTING_KEYS, "page_no")
        .agg(
            count_distinct("alert_uid").alias("alerts"),
            floor_timestamp(F.max("raised_at"), SECOND).alias("newest_alert"),
        )
    )


def with_page_cutoff_flag(
    df: DataFrame, page_summaries: DataFrame, history: timedelta = RESOLVED_LOOKBACK
) -> DataFrame:
    """Add a ``kept`` flag that is true for rows before their listing's cutoff page, if it has one.

    Listings are sorted newest first, so the cutoff is the first page after page 0 whose latest
    alert is older than ``history`` at the time of the pull.
    """
    exceeds_lookback = micros_between("newest_alert", "pulled_at") > to_micros(history)
    cutoff_pages = broadcast_if_small(
        page_summaries.filter((col("page_no") > 0) & exceeds_lookback)
        .groupBy(*_LISTING_KEYS)
        .agg(F.min("page_no").alias("stop_page"))
    )
    is_before_cutoff = expr("stop_page IS NULL OR page_no < stop_page")
    return (
        skew_join(df, cutoff_pages, _LISTING_KEYS, "left")
        .withColumn("kept", is_before_cutoff)
        .drop("stop_page")
    )


def resolved_alert_page_cut(
    spark: SparkSession, landing: str, history: timedelta = RESOLVED_LOOKBACK
) -> DataFrame:
    """Summarize the resolved alert pages and flag those retained under the ``history`` cutoff."""
    pages = materialize(
        summarize_resolved_pages(
            flatten_alerts(read_landed(spark, landing, "alert_feed"))
        )
    )
    return with_page_cutoff_flag(pages, pages, history)


def widen_context(alerts: DataFrame, registry: Table | None = None) -> DataFrame:
    """Replace ``alert_context`` with one column per distinct context key.

    If a ``registry`` is given, new keys are registered and the output includes every registered
    column in order, so schema evolution is additive only.
    """
    parsed = materialize(with_context_map(alerts).drop("alert_context"))
    return with_context_columns(parsed, resolve_context_columns(parsed, registry))


def staged_alerts(
    feed: DataFrame,
    registry: Table | None = None,
    without_copies: Deduplicator = drop_copies,
) -> DataFrame:
    """Return each pull's open and recently resolved alerts, flattened and with context columns."""
    alerts = flatten_alerts(feed)
    current_alerts = with_page_cutoff_flag(
        alerts, summarize_resolved_pages(alerts)
    ).filter("feed = 'open' OR feed = 'resolved' AND kept")
    deduplicated = without_copies(
        current_alerts.drop("kept"), ["alert_uid", *VERSION_ORDER_COLUMNS]
    )
    return (
        with_context(deduplicated, "alert_class", "last_triggered")
        .withColumnRenamed("device_name", "hostname")
        .withColumns(
            {
                "hostname": upper("hostname"),
                "response_actions": response_actions_json(col("response_actions")),
            }
        )
        .replace(MISSING_PLACEHOLDER, None)
        .transform(widen_context, registry)
    )


ALERTS = SnapshotJob(
    dataset="alerts",
    source=Source("rmm", "alerts"),
    inputs=("alert_feed",),
    transform=staged_alerts,
    record_key=("alert_uid", "feed", "page_no"),
    registry=REGISTRY_TABLE,
    drops_copies=True,
)


def stage_alerts(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage open and recently resolved alerts, and return the columns common to all pulls.

    The stored rows also have one column per context key.
    """
    return ALERTS.run_alone(spark, landing, warehouse).selectExpr(*FIXED_COLUMNS)


def alert_context_registry(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Stage any new alerts, and return each context key with its column name and data type.

    ``first_pulled_at`` is the earliest pull containing the key within the run that registered it.
    """
    target = Warehouse(spark, warehouse)
    with target.run() as ledger:
        ALERTS.run(landing, target, ledger)
    return target.table(REGISTRY_TABLE).read()
