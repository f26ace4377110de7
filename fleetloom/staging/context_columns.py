"""Expand alert context keys into columns and track those columns in a registry.

The registry table has one row per key. Each run finds new keys with an anti join and collects only
their column names to the driver. The plan that populates the columns does not grow with the number
of keys: keys are normalized within each row, then expanded by a single ``from_json`` call.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    get,
    inline_outer,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetloom.functions.alerts import MISSING_PLACEHOLDER, context_column_name
from fleetloom.functions.times import from_epoch_millis
from fleetloom.operators.costly import with_columns_once
from fleetloom.session import materialize_with_totals
from fleetloom.sinks.tables import Table

REGISTRY_TABLE = "staging.alert_context_keys"

# Data types of the documented measures. All other columns are strings, so a column's type never
# depends on which pulls are processed together.
_CONTEXT_COLUMN_TYPES = {
    "alert_context_last_triggered": "timestamp",
    "alert_context_total_volume": "double",
    "alert_context_free_space": "double",
    "alert_context_percentage": "double",
}


def resolve_context_columns(
    alerts: DataFrame, registry: Table | None = None
) -> list[str]:
    """Return registered column names followed by new ones, adding new keys to ``registry`` if given."""
    keys = alerts.select(explode(map_keys("context")).alias("context_key"), "pulled_at")
    keys = keys.groupBy("context_key").agg(F.min("pulled_at").alias("first_pulled_at"))
    columns = []
    if registry_exists := registry is not None and registry.exists():
        keys = keys.join(registry.read(), "context_key", "left_anti")
        columns = registry.progress()["columns"]
    column_name = context_column_name(col("context_key"))
    type_cases = [
        when(column_name == name, data_type)
        for name, data_type in _CONTEXT_COLUMN_TYPES.items()
    ]
    column_type = coalesce(*type_cases, lit("string"))
    registry_columns = [
        "context_key",
        column_name.alias("column_name"),
        column_type.alias("column_type"),
    ]
    new_keys, totals = materialize_with_totals(
        keys.select(*registry_columns, "first_pulled_at"),
        names="collect_set(column_name)",
    )
    columns += sorted(set(totals["names"]) - set(columns))
    if registry is not None and (totals["names"] or not registry_exists):
        registry.append(new_keys, {"columns": columns})
    return columns


def with_context_columns(alerts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``context`` map with ``columns``, which must cover all of its keys.

    If several keys normalize to the same column name, the first in code point order takes precedence.
    The remaining values, and any that cannot be cast to the column type, go to ``other_context``.
    """
    present_entries = map_entries(
        map_filter("context", lambda _, value: value != MISSING_PLACEHOLDER)
    )
    named_entries = transform(
        present_entries, lambda x: x.withField("name", context_column_name(x["key"]))
    )
    sorted_entries = sort_array(transform(named_entries, _to_precedence_key))
    entries = col("_entries")

    def is_first_valid_entry(entry: Column, index: Column) -> Column:
        return ~entry["misfits"] & ~entry["name"].eqNullSafe(
            get(entries, index - 1)["name"]
        )

    selected = F.filter(entries, is_first_valid_entry)
    remaining = F.filter(
        entries, lambda entry, index: ~is_first_valid_entry(entry, index)
    )
    df = with_columns_once(alerts, _entries=sorted_entries).drop("context")
    expanded_columns = []
    if columns:
        schema = StructType([StructField(name, StringType()) for name in columns])
        expanded_columns = [
            inline_outer(
                array(from_json(to_json(_entries_to_map(selected, "name")), schema))
            )
        ]
    other_context = coalesce(_entries_to_map(remaining, "key"), create_map()).alias(
        "other_context"
    )
    wide_df = df.select("*", *expanded_columns, other_context).drop("_entries")
    casts = {
        name: _read(col(name), data_type)
        for name, data_type in _CONTEXT_COLUMN_TYPES.items()
        if name in columns
    }
    return wide_df.withColumns(casts)


def _to_precedence_key(entry: Column) -> Column:
    """Build a struct that sorts entries by column name, then valid values first, then by key."""
    name, value = entry["name"], entry["value"]
    cast_failures = [
        when(name == column, _read(value, data_type).isNull())
        for column, data_type in _CONTEXT_COLUMN_TYPES.items()
    ]
    return struct(
        name.alias("name"),
        coalesce(*cast_failures, lit(False)).alias("misfits"),
        entry["key"].alias("key"),
        value.alias("value"),
    )


def _entries_to_map(entries: Column, key_field: str) -> Column:
    return map_from_entries(
        transform(entries, lambda x: struct(x[key_field], x["value"]))
    )


def _read(value: Column, data_type: str) -> Column:
    return (
        from_epoch_millis(value.try_cast("long"))
        if data_type == "timestamp"
        else value.try_cast(data_type)
    )
