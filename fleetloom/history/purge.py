"""Purge offboarded devices from the archives."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from fleetloom.functions.times import to_micros, micros_between
from fleetloom.history.archives import (
    RECORD_KEYS,
    get_archive_table,
    join_tombstones,
    get_tombstone_table,
    update_archive,
)
from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import skew_join
from fleetloom.session import run_concurrently, materialize
from fleetloom.sinks.ledger import FAILED, Ledger
from fleetloom.sinks.retention import describe_storage_usage, vacuum_stale_copies
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import read_landed
from fleetloom.staging.activity import with_details

OFFBOARDED_TABLE = "compliance.offboarded_devices"
PURGE_LOG_TABLE = "compliance.purge_log"

_DEVICE_COLUMNS = ["uid", "account_uid", "site_uid"]


def purge_offboarded_devices(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    unlisted_for: timedelta = timedelta(days=30),
) -> DataFrame:
    """Purge archived records, events and alerts of offboarded devices, and return counts per pull.

    A device is offboarded if it is marked as deleted or has been missing from its account's pulls
    for more than ``unlisted_for``. These devices are recorded in 'compliance.offboarded_devices',
    and their deleted row counts in 'compliance.purge_log'. The landing directory is never modified;
    tombstones prevent later loads from reinserting the purged records.

    Superseded files are deleted only if this call wrote them. As long as one from an earlier call
    contains a purged row, that archive's purge is recorded as failed, with the remaining file and
    byte counts. The 'show_old_copies' command lists those files.
    """
    target = Warehouse(spark, warehouse)
    with target.run() as ledger:
        for source, version in target.table(PURGE_LOG_TABLE).progress().items():
            if version == get_archive_table(target, source).version():
                # An interrupted run already logged this purge, so finish it before loading new data.
                _purge_source(target, ledger, source)
        load_tasks = [
            partial(update_archive, landing, target, ledger, source_name)
            for source_name in RECORD_KEYS
        ]
        run_concurrently(spark, *load_tasks)
        _update_offboarded(target, unlisted_for)
        for source in RECORD_KEYS:
            _purge_source(target, ledger, source)
    return reduce(
        DataFrame.union,
        [_count_purged_rows(landing, target, source) for source in RECORD_KEYS],
    )


def _update_offboarded(warehouse: Warehouse, unlisted_for: timedelta) -> None:
    offboarded_table = warehouse.table(OFFBOARDED_TABLE)
    archived = get_archive_table(warehouse, "device_snapshots").read()
    records = archived.select(
        *_DEVICE_COLUMNS,
        "id",
        "pulled_at",
        when(archived.deleted, "deleted").alias("reason"),
    )
    if offboarded_table.exists():
        records = records.unionByName(offboarded_table.read())
    devices = materialize(_find_offboarded_devices(records, unlisted_for))
    if not offboarded_table.exists() or _dataframes_differ(
        devices, offboarded_table.read()
    ):
        offboarded_table.replace(devices)


def _find_offboarded_devices(records: DataFrame, unlisted_for: timedelta) -> DataFrame:
    accounts = records.groupBy("account_uid").agg(F.max("pulled_at").alias("last_pull"))
    devices = skew_join(
        latest_per_key(records, ["uid"], ["pulled_at", "reason"]),
        accounts,
        ["account_uid"],
    )
    is_unlisted = micros_between("pulled_at", "last_pull") > to_micros(unlisted_for)
    reason = coalesce("reason", when(is_unlisted, "unlisted"))
    return (
        devices.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("last_pull")
    )


def _dataframes_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def _purge_source(warehouse: Warehouse, ledger: Ledger, source: str) -> None:
    """Delete the rows of offboarded devices from one archive.

    The purge is logged first, with the archive version, so a retry does not log the rows twice.
    """
    table = get_archive_table(warehouse, source)
    purge_log = warehouse.table(PURGE_LOG_TABLE)
    devices = warehouse.table(OFFBOARDED_TABLE).read()
    with ledger.step(f"archive_{source}", "purge") as step:
        records_to_purge = materialize(
            _find_records_to_purge(table.read(), source, devices)
        )
        step.row_count = records_to_purge.agg(zeroifnull(F.sum("rows"))).first()[0]
        if step.row_count:
            _write_tombstones(records_to_purge, warehouse, source)
            if purge_log.progress().get(source) != table.version():
                removed_counts = records_to_purge.groupBy("uid").agg(
                    F.sum("rows").alias("rows_removed")
                )
                entries = devices.select(
                    *_DEVICE_COLUMNS, "reason", lit(source).alias("source")
                )
                purge_log.append(
                    entries.join(removed_counts, "uid"),
                    purge_log.progress() | {source: table.version()},
                )
            table.delete(records_to_purge.select(RECORD_KEYS[source]))
        stale_copies = vacuum_stale_copies(table, ledger, f"archive_{source}")
        if stale_copies and get_tombstone_table(warehouse, source).exists():
            reader = warehouse.spark.read.schema(table.schema())
            stale_df = reader.parquet(
                *[copy.folder for copy in stale_copies], recursiveFileLookup=True
            )
            if remaining := join_tombstones(
                stale_df, warehouse, source, "left_semi"
            ).count():
                step.status_code = FAILED
                step.message = f"{describe_storage_usage(stale_copies)}. {remaining} purged rows are still to be removed"


def _write_tombstones(
    records_to_purge: DataFrame, warehouse: Warehouse, source: str
) -> None:
    """Append tombstones for the records being purged.

    Device tombstones end at the last purged pull, so a later record can re-enroll the device.
    Event and alert tombstones are permanent.
    """
    tombstone_table = get_tombstone_table(warehouse, source)
    cutoff_expr = "last_pull" if source == "device_snapshots" else "timestamp(NULL)"
    keys = records_to_purge.selectExpr(
        RECORD_KEYS[source], f"{cutoff_expr} AS purged_until"
    )
    tombstone_table.append(
        keys.subtract(tombstone_table.read()) if tombstone_table.exists() else keys
    )


def _find_records_to_purge(df: DataFrame, source: str, devices: DataFrame) -> DataFrame:
    """Return record keys with any row linked to ``devices``, with device ``uid`` and row count."""
    key = RECORD_KEYS[source]
    owner_uid = col("by_uid")
    if source == "activity_logs":
        id_lookup = devices.groupBy(devices.id.alias("device_id")).agg(
            F.min("uid").alias("by_id")
        )
        device_refs = with_details(df, "device_uid").select(
            key, "pulled_at", "device_uid", "device_id"
        )
        device_refs = skew_join(device_refs, id_lookup, ["device_id"], "left")
        owner_uid = coalesce(owner_uid, "by_id")
    else:
        uid_column = (
            "uid" if source == "device_snapshots" else "alert_source_info.device_uid"
        )
        device_refs = df.selectExpr(key, "pulled_at", f"{uid_column} AS device_uid")
    uid_lookup = devices.selectExpr("uid AS device_uid", "uid AS by_uid")
    return (
        skew_join(device_refs, uid_lookup, ["device_uid"], "left")
        .groupBy(col(key).alias("record"))
        .agg(
            F.min(owner_uid).alias("uid"),
            count("*").alias("rows"),
            F.max("pulled_at").alias("last_pull"),
        )
        .filter("uid IS NOT NULL")
        .withColumn(key, col("record"))
    )


def _count_purged_rows(landing: str, warehouse: Warehouse, source: str) -> DataFrame:
    landed_counts = (
        read_landed(warehouse.spark, landing, source).groupBy("pulled_at").count()
    )
    archived_counts = (
        get_archive_table(warehouse, source)
        .read()
        .groupBy("pulled_at")
        .agg(count("*").alias("kept"))
    )
    return landed_counts.join(archived_counts, "pulled_at", "left").selectExpr(
        f"'{source}' AS source",
        "pulled_at",
        "count AS rows_before",
        "count - zeroifnull(kept) AS rows_removed",
        "zeroifnull(kept) AS rows_after",
    )
