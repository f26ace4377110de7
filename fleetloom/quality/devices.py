"""Validation rules for archived device records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lower,
    struct,
    trim,
    when,
)

from fleetloom.functions.devices import os_build
from fleetloom.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
from fleetloom.session import run_concurrently, materialize
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import check_schema, read_landed
from fleetloom.staging.devices import NULL_PLACEHOLDERS, EPOCH_COLUMNS


def record_rules() -> dict[str, Column]:
    """Map rule names to predicates that a nested record must satisfy. Null is a violation."""
    patching = col("patch_management")
    earliest = least(*EPOCH_COLUMNS)
    latest = greatest(*EPOCH_COLUMNS)
    epochs_in_range = (earliest >= MIN_EPOCH_MILLIS) & (latest <= MAX_EPOCH_MILLIS)
    return {
        "no_hostname": ~lower(trim("hostname")).isin(*NULL_PLACEHOLDERS),
        "no_os_build": os_build(col("operating_system")).isNotNull(),
        "no_category": col("device_type.category").isNotNull(),
        "bad_patch_counts": (patching["patches_approved_pending"] >= 0)
        & (patching["patches_installed"] >= 0),
        "bad_epoch": earliest.isNull() | epochs_in_range,
    }


def device_record_validation(
    spark: SparkSession, landing: str, warehouse: str | None = None
) -> DataFrame:
    """Validate archived device records for staging and return one row per rule violation.

    Invalid records are quarantined in full, and pass/fail counts per pull are written to
    'quality.device_validation'. The job fails if the input does not match its declared schema.
    """
    check_schema(spark, landing, "device_snapshots")
    records = read_landed(spark, landing, "device_snapshots")
    violations = [
        when(~check.eqNullSafe(True), rule) for rule, check in record_rules().items()
    ]
    deduped = records.groupBy("uid", "pulled_at").agg(
        any_value(struct(*records.columns)).alias("record"), count("*").alias("copies")
    )
    failed_rules = array_compact(
        array(when(deduped.copies > 1, "repeated"), *violations)
    )
    validated = materialize(
        deduped.select("record.*", "record", "copies")
        .withColumn("rules", failed_rules)
        .selectExpr(
            "pulled_at",
            "rules",
            "copies",
            "IF(size(rules) > 0, record, NULL) AS record",
        )
    )

    target = Warehouse(spark, warehouse)
    invalid = validated.filter("size(rules) > 0").select("record.*", "copies", "rules")
    counts_per_pull = validated.groupBy("pulled_at").agg(
        expr("count_if(size(rules) = 0) AS passed"),
        expr("count_if(size(rules) > 0) AS failed"),
    )
    run_concurrently(
        spark,
        lambda: target.quarantine("device_records", invalid),
        lambda: target.table("quality.device_validation").replace(counts_per_pull),
    )
    return invalid.select(
        "uid", "pulled_at", explode("rules").alias("rule"), "site_uid"
    )
