"""Device tables: current state and SCD Type 2 version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, lag, lead, struct, upper

from fleetloom.functions.times import to_utc_date
from fleetloom.operators.dedupe import drop_copies, latest_per_key
from fleetloom.plans.incremental import merge_new_pulls
from fleetloom.session import materialize
from fleetloom.sinks.tables import PartitionSpec
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from fleetloom.sources.records import device_records_from_pages
from fleetloom.staging.devices import NULL_PLACEHOLDERS

CURRENT_COLUMNS = [
    "site_uid",
    "hostname",
    "operating_system",
    "deleted",
    "patches_installed",
]
VERSIONED_COLUMNS = [
    "site_uid",
    "hostname",
    "operating_system",
    "display_version",
    "antivirus_status",
]


def device_pull_upsert(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the landed device pull into 'history.current_devices' and tell what changed.

    The table starts out from the archive. ``change`` is 'inserted', 'updated', 'unchanged',
    'absent' from the pull, or 'outdated' if the table is at least as new. No device is removed,
    and only those that the pull brings up to date are written, however large the fleet.
    """
    table = Warehouse(spark, warehouse).keyed_table("history.current_devices")
    if not table.exists():
        initial_state = _get_current_state(
            read_landed(spark, landing, "device_snapshots"), ["pulled_at"]
        )
        table.upsert(initial_state, ["uid"])
    page_records = device_records_from_pages(
        read_landed(spark, landing, "device_pages")
    )
    incoming = _get_current_state(page_records, ["pulled_at", "page_id", "item_no"])

    def select_state_struct(devices: DataFrame, alias: str) -> DataFrame:
        state_expr = f"struct({', '.join(CURRENT_COLUMNS)})"
        return devices.selectExpr(
            "uid", f"pulled_at AS {alias}_at", f"{state_expr} AS {alias}"
        )

    changes = materialize(
        select_state_struct(table.read(), "old")
        .join(
            select_state_struct(
                incoming.filter(~incoming.uid.isin(*NULL_PLACEHOLDERS)), "new"
            ),
            "uid",
            "full",
        )
        .selectExpr(
            "uid",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'absent'
                    WHEN new_at <= old_at THEN 'outdated'
                    WHEN new = old THEN 'unchanged'
                    ELSE 'updated' END AS change""",
            "greatest(old_at, new_at) AS pulled_at",
            "IF(old IS NULL OR new_at > old_at, new, old) AS state",
        )
        .select("uid", "change", "pulled_at", "state.*")
    )
    upserts = changes.filter("change NOT IN ('absent', 'outdated')").drop("change")
    if not upserts.isEmpty():
        table.upsert(upserts, ["uid"])
    return changes


def _get_current_state(records: DataFrame, order_columns: list[str]) -> DataFrame:
    normalized = records.withColumns(
        {
            "hostname": upper("hostname"),
            "patches_installed": col("patch_management.patches_installed"),
        }
    ).select("uid", *order_columns, *CURRENT_COLUMNS)
    latest = latest_per_key(
        normalized.replace(list(NULL_PLACEHOLDERS), None, CURRENT_COLUMNS),
        ["uid"],
        order_columns,
    )
    return latest.select("uid", "pulled_at", *CURRENT_COLUMNS)


def device_change_history(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    pulls_per_run: int | None = None,
) -> DataFrame:
    """Keep each device's versions, with their validity periods, in 'history.device_versions'.

    A version lasts while site, host name, system, agent version and antivirus status stay the same.
    New pulls extend or close the open versions, and leave closed ones alone. Late records of an
    earlier pull could split a version in two, so then the history is built again from the archive.
    """
    table = Warehouse(spark, warehouse).table(
        "history.device_versions",
        PartitionSpec(to_utc_date("valid_to"), final="valid_to IS NOT NULL"),
    )
    return merge_new_pulls(
        landing,
        "device_snapshots",
        table,
        ["uid"],
        _build_versions,
        _merge_consecutive_versions,
        pulls_per_run,
        in_order=True,
    )


def _build_versions(records: DataFrame) -> DataFrame:
    versions = records.select("*", "antivirus.antivirus_status").selectExpr(
        "uid",
        "1 AS version_no",
        "pulled_at AS valid_from",
        "1L AS pulls",
        *VERSIONED_COLUMNS,
    )
    return _merge_consecutive_versions(drop_copies(versions, ["uid", "valid_from"]))


def _merge_consecutive_versions(versions: DataFrame) -> DataFrame:
    """Merge identical consecutive versions, renumber from the first, and set ``valid_to``."""
    device_window = Window.partitionBy("uid").orderBy("valid_from")
    state = struct(*VERSIONED_COLUMNS)
    version_no = (
        first("version_no").over(device_window)
        + count_if("changed").over(device_window)
        - 1
    )
    return (
        versions.withColumn(
            "changed", ~state.eqNullSafe(lag(state).over(device_window))
        )
        .withColumn("version_no", version_no.cast("int"))
        .groupBy("uid", "version_no", *VERSIONED_COLUMNS)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("pulls").alias("pulls"))
        .withColumn("valid_to", lead("valid_from").over(device_window))
        .select(
            "uid", "version_no", "valid_from", "valid_to", "pulls", *VERSIONED_COLUMNS
        )
    )
