"""Persistent SQL views over stored tables.

Each view in Spark's catalog reads the table's current folders, so no data is copied. The warehouse
keeps a registry of views, and every commit refreshes them before any old version is vacuumed.
"""

from urllib.parse import quote, unquote

from pyspark.sql.types import StructType

from fleetloom.location import Location
from fleetloom.sinks.keyed import CHANGE_COLUMN, TOMBSTONE_COLUMN, KeyedTable
from fleetloom.sinks.tables import Table

_VIEW_SUFFIX = ".view"


def register_view(table: Table, name: str) -> None:
    """Create the view ``name`` over the table and register it for refresh on every commit."""
    _show(table, [name])
    if name not in list_view_names(table):
        (
            _view_registry_folder(table) / f"{quote(name, safe='')}{_VIEW_SUFFIX}"
        ).create_text("")


def list_view_names(table: Table) -> list[str]:
    """Return the names of the views registered for the table."""
    files = _view_registry_folder(table).names(f"*{_VIEW_SUFFIX}")
    return [unquote(file.removesuffix(_VIEW_SUFFIX)) for file in files]


def move_names(table: Table) -> None:
    """Point all registered views at the current version, creating any missing from the catalog."""
    if names := list_view_names(table):
        _show(table, names)


def _view_registry_folder(table: Table) -> Location:
    """Return the registry folder, kept outside the table so that a restored table has its views."""
    return table.location.parent / "_names" / table.location.name


def _show(table: Table, names: list[str]) -> None:
    spark = table.location.spark
    query = _current_rows_sql(table)
    for name in names:
        *namespace, _ = parts = [_quote_identifier(part) for part in name.split(".")]
        if namespace:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(namespace)}")
        spark.sql(f"CREATE OR REPLACE VIEW {'.'.join(parts)} AS {query}")


def _current_rows_sql(table: Table) -> str:
    if isinstance(table, KeyedTable):
        return _merge_on_read_sql(table, table.schema())
    return _stored_rows_sql(table, table.schema(), table.folders())


def _merge_on_read_sql(table: KeyedTable, schema: StructType) -> str:
    """Build a query that merges the deltas into the base.

    Only the deltas are ranked, so the base is never sorted and often not even shuffled.
    """
    base_path, *delta_paths = table.folders()
    select_list = ", ".join(
        _quote_identifier(name)
        for name in schema.names
        if name not in (CHANGE_COLUMN, TOMBSTONE_COLUMN)
    )
    base_sql = f"SELECT {select_list} FROM ({_stored_rows_sql(table, schema, [base_path])}) base"
    if not delta_paths:
        return f"{base_sql} WHERE NOT {TOMBSTONE_COLUMN}"
    keys = list(map(_quote_identifier, table.keys()))
    changes_sql = _stored_rows_sql(table, schema, delta_paths)
    join_condition = " AND ".join(f"base.{key} <=> changes.{key}" for key in keys)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {CHANGE_COLUMN} DESC"
    ranked_sql = (
        f"SELECT *, row_number() OVER ({window_spec}) AS _rank FROM ({changes_sql})"
    )
    return (
        f"{base_sql} ANTI JOIN ({changes_sql}) changes ON {join_condition} WHERE NOT {TOMBSTONE_COLUMN}"
        f" UNION ALL SELECT {select_list} FROM ({ranked_sql}) WHERE _rank = 1 AND NOT {TOMBSTONE_COLUMN}"
    )


def _stored_rows_sql(table: Table, schema: StructType, paths: list[str]) -> str:
    """Build a query over the given current folders. Columns not yet in any file are null."""
    root = table.location.path
    folders = [path.removeprefix(f"{root}/") for path in paths]
    source, file_columns = "range(0)", []
    if folders:
        # Schemas can only differ between writes, and schema merging opens every file.
        merge_schema = len({folder.partition("/")[0] for folder in folders}) > 1
        path_glob = _quote_identifier(f"{root}/{{{','.join(folders)}}}")
        source = f"parquet.{path_glob} WITH (recursiveFileLookup = true, mergeSchema = {merge_schema})"
        spark = table.location.spark
        has_all_columns = not merge_schema and table.is_one_write()
        file_columns = (
            schema.names if has_all_columns else spark.sql(f"FROM {source}").columns
        )
    missing_fields = StructType(
        [field for field in schema if field.name not in file_columns]
    )
    if len(missing_fields):
        null_columns_sql = f"inline_outer(CAST(NULL AS ARRAY<STRUCT<{missing_fields.toNullable().toDDL()}>>))"
        source = (
            f"(SELECT {'*, ' * bool(file_columns)}{null_columns_sql} FROM {source})"
        )
    return f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {source}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
