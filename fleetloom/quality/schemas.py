"""Profiling of loosely typed feeds to detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    get,
    lit,
    nullifzero,
    posexplode,
    when,
)

from fleetloom.functions.times import iso_date
from fleetloom.operators.joins import skew_join
from fleetloom.operators.json_fields import (
    json_type,
    typed_map_field,
    extract_json_fields,
)
from fleetloom.session import materialize
from fleetloom.sources.csv_text import BOOLEAN_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN
from fleetloom.sources.landing import read_landed
from fleetloom.staging.activity import read_latest_events
from fleetloom.staging.assets import ASSET_COLUMNS, parse_asset_records


def details_schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the keys and value types in activity details, with when and how often they occur.

    Returns one row per category, key and type. A key with multiple types, a late first pull or a
    ``share`` below 1 indicates schema drift.
    """
    events = extract_json_fields(
        read_latest_events(spark, landing), "details", {"fields": typed_map_field()}
    )
    fields = events.selectExpr(
        "category",
        "pulled_at",
        "fields IS NOT NULL AS sound",
        "posexplode_outer(fields) AS (place, detail_key, value)",
    ).filter("sound")
    # Counting first keys and empty objects gives the event count in the same pass.
    key_stats = materialize(
        fields.groupBy(
            "category", "detail_key", json_type(fields.value).alias("json_type")
        ).agg(
            count("*").alias("events"),
            expr("count_if(coalesce(place, 0) = 0) AS as_first_key"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
    )
    totals = key_stats.groupBy("category").agg(
        F.sum("as_first_key").alias("all_events")
    )
    return skew_join(
        key_stats.filter("detail_key IS NOT NULL"), totals, ["category"]
    ).selectExpr(
        "category",
        "detail_key",
        "json_type",
        "events",
        "events / all_events AS share",
        "first_pulled_at",
        "last_pulled_at",
    )


def asset_column_types(spark: SparkSession, landing: str) -> DataFrame:
    """Infer the narrowest type that fits all values in each asset export column."""
    records = parse_asset_records(read_landed(spark, landing, "asset_exports"))
    valid_fields = when(records.problem.isNull(), records.fields)
    cells = records.select(posexplode(valid_fields).alias("place", "value"))
    type_checks = {
        "integer": cells.value.rlike(INTEGER_PATTERN),
        "number": cells.value.rlike(DECIMAL_PATTERN),
        "boolean": cells.value.rlike(BOOLEAN_PATTERN),
        "date": iso_date(cells.value).isNotNull(),
    }
    counts = cells.groupBy("place").agg(
        count_if(cells.value == "").alias("empty_values"),
        count_if(cells.value != "").alias("filled_values"),
        *[
            count_if(check).alias(f"{dtype}_values")
            for dtype, check in type_checks.items()
        ],
    )
    non_empty = nullifzero(counts.filled_values)
    candidates = [
        when(counts[f"{dtype}_values"] == non_empty, dtype) for dtype in type_checks
    ]
    return counts.select(
        get(lit(list(ASSET_COLUMNS)), "place").alias("column_name"),
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        *counts.drop("place").columns,
    )
