"""Parsing of API pages into the landing folder's record tables.

The API uses camelCase keys and the tables use snake_case for the same fields, so the JSON paths
are derived from each table's declared schema.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructField, StructType

from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.json_fields import Field, flag, integer, raw, text
from fleetloom.sources.pages import extract_page_items
from fleetloom.sources.schemas import LANDED_SCHEMAS

_READERS_BY_TYPE = {"string": text, "bigint": integer, "boolean": flag}


def device_records_from_pages(pages: DataFrame) -> DataFrame:
    """Parse device pages into ``page_id``, ``item_no`` and the ``device_snapshots`` columns."""
    return _parse_records(
        pages, "devices", "device_snapshots", ["pulled_at", "account_uid"]
    )


def archivable_devices(pages: DataFrame) -> DataFrame:
    """Drop records missing a required archive key, then keep the last one per device and pull."""
    records_df = device_records_from_pages(pages).dropna(
        subset=["id", "uid", "site_id", "site_uid"]
    )
    return latest_per_key(
        records_df, ["uid", "pulled_at"], ["page_id", "item_no"]
    ).drop("page_id", "item_no")


def activity_from_pages(pages: DataFrame) -> DataFrame:
    """Parse activity pages into ``page_id``, ``item_no`` and the ``activity_logs`` columns."""
    key_overrides = {"date_s": "date", "user_info": "user"}
    return _parse_records(
        pages, "activities", "activity_logs", ["pulled_at"], key_overrides
    )


def alerts_from_pages(pages: DataFrame) -> DataFrame:
    """Parse alert pages into ``page_id``, ``item_no`` and the ``alert_feed`` columns.

    The pages must have a ``feed`` column.
    """
    alerts_df = _parse_records(
        pages,
        "alerts",
        "alert_feed",
        from_page=["pulled_at", "account_uid", "feed", "page_no"],
        keys={"timestamp_ms": "timestamp"},
        as_json=["alert_context", "response_actions"],
    )
    actions_type = StructType.fromDDL(LANDED_SCHEMAS["alert_feed"])[
        "response_actions"
    ].dataType
    camel_case_fields = [
        f"{_to_camel_case(field.name)}:{field.dataType.simpleString()}"
        for field in actions_type.elementType
    ]
    parsed_actions = from_json(
        "response_actions", f"array<struct<{','.join(camel_case_fields)}>>"
    )
    return alerts_df.withColumn("response_actions", parsed_actions.cast(actions_type))


def _parse_records(
    pages: DataFrame,
    array_key: str,
    table: str,
    from_page: Collection[str],
    keys: Mapping[str, str] | None = None,
    as_json: Collection[str] = (),
) -> DataFrame:
    """Parse the elements of ``array_key`` into the schema of ``table``.

    ``keys`` overrides the default camelCase JSON keys; ``as_json`` columns stay raw JSON strings.
    """
    fields: dict[str, Field] = {}

    def build_select_expr(column: StructField, *parent_path: str) -> str:
        path = (
            *parent_path,
            (keys or {}).get(column.name) or _to_camel_case(column.name),
        )
        if isinstance(column.dataType, StructType):
            child_exprs = ", ".join(
                build_select_expr(child, *path) for child in column.dataType
            )
            return f"struct({child_exprs}) AS {column.name}"
        leaf_alias = f"_field{len(fields)}"
        reader = (
            raw
            if column.name in as_json
            else _READERS_BY_TYPE[column.dataType.simpleString()]
        )
        fields[leaf_alias] = reader(*path)
        return f"{leaf_alias} AS {column.name}"

    schema = StructType.fromDDL(LANDED_SCHEMAS[table])
    select_exprs = [
        column.name if column.name in from_page else build_select_expr(column)
        for column in schema
    ]
    return extract_page_items(pages, array_key, fields).selectExpr(
        "page_id", "item_no", *select_exprs
    )


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
