"""Streaming jobs for alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, inline, struct

from fleetloom.functions.alerts import MISSING_PLACEHOLDER
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import materialize, materialize_with_totals
from fleetloom.sinks.keyed import KeyedTable
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.staging.alerts import VERSION_ORDER_COLUMNS, flatten_alerts
from fleetloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    is_batch_committed,
    upsert_once,
)
from fleetloom.streaming.state import track_latest_by_key

_ALERT_KEYS = ["alert_uid"]
_SITE_ALERT_KEYS = ["site_uid", "alert_uid"]
_GROUP_KEYS = ["site_uid", "priority"]
_COUNT_COLUMNS = ["open_alerts", "muted_alerts"]
_IS_OPEN = "feed = 'open'"
_OLDEST_ALERT_REMOVED = "leaving = oldest AND (entering <= oldest) IS NOT TRUE"


def stream_open_alerts(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain open alert counts per client and priority in 'live.open_alerts'.

    The state store tracks each alert's latest version, so a late-arriving older version cannot
    reopen it, along with every site that has reported it. Open alerts are stored by site in
    'live.alerts'. Each micro-batch looks up and upserts only its own alerts and updates the counts
    incrementally. A site's other alerts are read only when a group's oldest alert is removed.
    """
    job = StreamJob("open_alerts", Warehouse(spark, warehouse), pace)
    still_open = job.warehouse.keyed_table("live.alerts")
    counts_table = job.warehouse.keyed_table("live.open_alerts")
    alert_versions = (
        flatten_alerts(job.source(landing, "alert_feed"))
        .select(
            *_ALERT_KEYS, *VERSION_ORDER_COLUMNS, *_GROUP_KEYS, "muted", "raised_at"
        )
        .replace(MISSING_PLACEHOLDER, None, "priority")
    )
    # Wrap site_uid in a struct so that collect_set does not drop nulls.
    sites = collect_set(struct("site_uid"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df)
        opened = changes.filter(_IS_OPEN).drop("sites")
        replaced = opened.limit(0)
        if still_open.exists():
            replaced = materialize(
                still_open.look_up(changes.select(inline("sites"), *_ALERT_KEYS))
            )
        deletes = skew_join(
            replaced, opened, _SITE_ALERT_KEYS, "left_anti", match_nulls=True
        )
        delta = opened.unionByName(
            deletes.select(*_SITE_ALERT_KEYS), allowMissingColumns=True
        )
        # Commit the counts first: a replay can only recompute them from the pre-update alerts table.
        if not is_batch_committed(counts_table, batch_id):
            updated_counts = _compute_updated_counts(
                counts_table, still_open, opened, replaced
            )
            upsert_once(
                counts_table,
                updated_counts,
                batch_id,
                _GROUP_KEYS,
                removed="open_alerts = 0",
            )
        upsert_once(
            still_open, delta, batch_id, _SITE_ALERT_KEYS, removed="feed IS NULL"
        )

    return job.maintain(
        counts_table,
        track_latest_by_key(
            alert_versions, "alert_uid", VERSION_ORDER_COLUMNS, sites=sites
        ),
        process_batch,
    )


def _compute_updated_counts(
    counts_table: KeyedTable,
    still_open: KeyedTable,
    opened: DataFrame,
    replaced: DataFrame,
) -> DataFrame:
    """Return updated counts, including zeros, for groups with an ``opened`` or ``replaced`` alert."""
    if not still_open.exists():
        return _aggregate_deltas(_to_count_deltas(opened, 1, "oldest_raised_at"))
    deltas = _to_count_deltas(opened, 1, "entering").unionByName(
        _to_count_deltas(replaced, -1, "leaving"), True
    )
    stored_counts = counts_table.look_up(deltas).withColumnRenamed(
        "oldest_raised_at", "oldest"
    )
    updated_counts, totals = materialize_with_totals(
        _aggregate_deltas(deltas.unionByName(stored_counts, True)).selectExpr(
            *_GROUP_KEYS,
            *_COUNT_COLUMNS,
            "least(entering, nullif(oldest, leaving)) AS oldest_raised_at",
            f"open_alerts > 0 AND {_OLDEST_ALERT_REMOVED} AS is_unsure",
        ),
        unsure="count_if(is_unsure)",
    )
    if not totals["unsure"]:
        return updated_counts.drop("is_unsure")
    unchanged_alerts = _staying(
        still_open, updated_counts.filter("is_unsure").select(*_GROUP_KEYS), replaced
    )
    return _aggregate_deltas(
        updated_counts.drop("is_unsure").unionByName(
            _to_count_deltas(unchanged_alerts, 0, "oldest_raised_at")
        )
    )


def _staying(
    still_open: KeyedTable, groups: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Return the stored alerts in ``groups`` that the batch leaves unchanged."""
    site_alerts = still_open.look_up(groups.select("site_uid"))
    alerts = skew_join(
        site_alerts,
        broadcast_if_small(groups),
        _GROUP_KEYS,
        "left_semi",
        match_nulls=True,
    )
    return skew_join(
        alerts,
        broadcast_if_small(replaced.select(*_ALERT_KEYS)),
        _ALERT_KEYS,
        "left_anti",
    )


def _to_count_deltas(alerts: DataFrame, step: int, time_column: str) -> DataFrame:
    """Map each alert to count deltas for its group, with ``raised_at`` aliased to ``time_column``."""
    return alerts.selectExpr(
        *_GROUP_KEYS,
        f"{step}L AS open_alerts",
        f"IF(muted, {step}L, 0L) AS muted_alerts",
        f"raised_at AS {time_column}",
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the count columns and take the minimum of each timestamp column per group."""
    measures = [name for name in deltas.columns if name not in _GROUP_KEYS]
    return deltas.groupBy(*_GROUP_KEYS).agg(
        *[
            (F.sum if name in _COUNT_COLUMNS else F.min)(name).alias(name)
            for name in measures
        ]
    )
