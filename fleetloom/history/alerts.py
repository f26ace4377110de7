"""Incrementally maintained alert state and context tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetloom.functions.times import to_utc_date
from fleetloom.operators.dedupe import latest_per_key, latest_with_aggregates
from fleetloom.plans.incremental import (
    collect_distinct_pulls,
    merge_new_pulls,
    union_pull_lists,
)
from fleetloom.sinks.tables import PartitionSpec
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.alerts import (
    VERSION_ORDER_COLUMNS,
    flatten_alerts,
    widen_context,
)

_STATE_COLUMNS = [
    "priority",
    "ticket_number",
    "resolved_by",
    "device_uid",
    "raised_at",
    "resolved_on",
]


def alert_state_upsert(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pulls_per_run: int | None = None,
) -> DataFrame:
    """Upsert the latest state of each alert, open or resolved, into 'history.alerts'.

    The table is partitioned by last-seen date, so alerts resolved long ago are not rewritten.
    """
    alerts = merge_new_pulls(
        landing,
        "alert_feed",
        Warehouse(spark, warehouse).table(
            "history.alerts", PartitionSpec(to_utc_date("pulled_at"))
        ),
        ["alert_uid"],
        _aggregate_alert_feed,
        _merge_alert_states,
        pulls_per_run,
    )
    return alerts.selectExpr(
        "alert_uid",
        "feed AS state",
        *_STATE_COLUMNS,
        "first_pulled_at",
        "pulled_at AS last_pulled_at",
        "bigint(size(open_in)) AS open_pulls",
    )


def _aggregate_alert_feed(feed: DataFrame) -> DataFrame:
    return latest_with_aggregates(
        flatten_alerts(feed).select(
            "alert_uid", *VERSION_ORDER_COLUMNS, *_STATE_COLUMNS
        ),
        ["alert_uid"],
        VERSION_ORDER_COLUMNS,
        first_pulled_at=F.min("pulled_at"),
        open_in=collect_distinct_pulls(expr("IF(feed = 'open', pulled_at, NULL)")),
    )


def _merge_alert_states(alerts: DataFrame) -> DataFrame:
    return latest_with_aggregates(
        alerts,
        ["alert_uid"],
        VERSION_ORDER_COLUMNS,
        first_pulled_at=F.min("first_pulled_at"),
        open_in=union_pull_lists("open_in"),
    )


def alert_context_wide(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pulls_per_run: int | None = None,
) -> DataFrame:
    """Upsert each alert's latest context into 'history.alert_contexts', with one column per key.

    The schema evolves when a pull introduces a new key. Existing rows return null for the new
    column without being rewritten. 'history.alert_context_keys' maps keys to columns and types.
    """
    target = Warehouse(spark, warehouse)

    def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
        return latest_per_key(alerts, ["alert_uid"], VERSION_ORDER_COLUMNS)

    def build_wide_contexts(feed: DataFrame) -> DataFrame:
        contexts = deduplicate_alerts(
            feed.select("alert_uid", *VERSION_ORDER_COLUMNS, "alert_context")
        )
        return widen_context(contexts, target.table("history.alert_context_keys"))

    return merge_new_pulls(
        landing,
        "alert_feed",
        target.table("history.alert_contexts", PartitionSpec(to_utc_date("pulled_at"))),
        ["alert_uid"],
        build_wide_contexts,
        deduplicate_alerts,
        pulls_per_run,
    )
