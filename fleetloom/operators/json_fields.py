"""Extract strictly typed columns from JSON text using declared fields.

``from_json`` alone is too permissive for vendor data: it ignores trailing content, returns partial
results for malformed objects, and coerces numbers to strings. Here, malformed JSON yields no fields
at all, and a missing or wrongly typed value becomes null without affecting other fields.

Variants are used only to detect a value's type. Spark decodes their strings in the JVM's default
charset, which corrupts non-ASCII text on executors that don't run in UTF-8.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    try_element_at,
)

from fleetloom.functions.times import MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS
from fleetloom.operators.costly import with_columns_once

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error')"""

# Randomized so that no document can use the key to break out of its wrapper.
_SENTINEL_KEY = f"s{token_hex(8)}"

# JSON may contain duplicate keys, which by default would make the variant type check fail.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Matches a line that could be a non-string JSON value that the parser coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'\n([\[{"]|(true|false|-?\d++(\.\d++)?([eE][-+]?\d++)?)\n)'

# JSON type names, keyed by the first four letters of the SQL type they are parsed into.
_TYPE_NAMES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}


@dataclass(frozen=True)
class Field:
    """A JSON value's path, parse type and post-processing SQL template, with the value as ``{0}``.

    ``strings`` is SQL selecting the parts of the value that must be JSON strings. If any may have
    been coerced, ``finish`` also receives the value as ``{1}``, with variants in place of strings;
    otherwise ``{1}`` is null.
    """

    path: tuple[str, ...]
    parsed_as: str
    finish: str = "{0}"
    strings: str = ""


def text(*path: str) -> Field:
    """Declare a JSON string field."""
    return Field(path, "string", _string_or_null_sql("{0}", "{1}"), strings="{0}")


def integer(*path: str) -> Field:
    """Declare a JSON integer field."""
    return Field(path, "bigint")


def number(*path: str) -> Field:
    """Declare a field that accepts any JSON number."""
    return Field(path, "double")


def flag(*path: str) -> Field:
    """Declare a JSON boolean field."""
    return Field(path, "boolean")


def epoch_millis(*path: str) -> Field:
    """Declare an epoch milliseconds field, parsed as a timestamp or null if out of range."""
    in_range = f"{{0}} >= {MIN_EPOCH_MILLIS} AND {{0}} <= {MAX_EPOCH_MILLIS}"
    return Field(path, "bigint", f"timestamp_millis(IF({in_range}, {{0}}, NULL))")


def raw(*path: str) -> Field:
    """Declare a field that returns strings unchanged and any other value as JSON text."""
    return Field(path, "string")


def elements(*path: str) -> Field:
    """Declare a JSON array field of ``raw`` elements, such as objects to be parsed later."""
    return Field(path, "array<string>")


def text_elements(*path: str) -> Field:
    """Declare a JSON string array field, with null for non-string elements."""
    validated_sql = (
        f"transform({{0}}, (one, i) -> {_string_or_null_sql('one', 'get({1}, i)')})"
    )
    return Field(path, "array<string>", validated_sql, strings="{0}")


def map_field(*path: str) -> Field:
    """Declare a JSON object field, parsed as a map of ``raw`` values in document order.

    Duplicate keys keep their last value.
    """
    return Field(
        path, "map<string,string>", _deduplicate_keys_sql(_last_value_sql("{0}"))
    )


def string_map_field(*path: str) -> Field:
    """Like ``map_field``, with null for non-string values."""
    validated_sql = _deduplicate_keys_sql(
        _string_or_null_sql(_last_value_sql("{0}"), _last_value_sql("{1}")),
        "{1} IS NULL",
    )
    return Field(path, "map<string,string>", validated_sql, strings="map_values({0})")


def typed_map_field(*path: str) -> Field:
    """Like ``map_field``, with variant values for use with ``json_type``."""
    return Field(
        path, "map<string,variant>", _deduplicate_keys_sql(_last_value_sql("{0}"))
    )


def is_object() -> Field:
    """Declare a non-null field that is true if the entire input is one valid JSON object."""
    return Field((), "", "{0} IS NOT NULL")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = map_from_arrays(
        lit(list(_TYPE_NAMES)), lit(list(_TYPE_NAMES.values()))
    )
    return try_element_at(type_names, substring(schema_of_variant(value), 1, 4))


def extract_json_fields(
    df: DataFrame, json: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Add one column per field of a JSON object, replacing any column of the same name.

    ``json`` is a column name or SQL expression, parsed once for all fields. Only ambiguous rows are
    reparsed: to distinguish a type mismatch from malformed JSON when the parser reports an error,
    and to distinguish a string such as "7" from the number.
    """
    path_types = {
        field.path: field.parsed_as for field in fields.values() if field.parsed_as
    }
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    second_element = f"get(_parsed.{_SENTINEL_KEY}, 1)"
    has_sentinel = (
        f"get({second_element}, 0) = '{_SENTINEL_KEY}'"
        if _is_array(path_types)
        else f"{second_element}['{_SENTINEL_KEY}'] IS NOT NULL"
    )
    is_well_formed = (
        f"_parsed.error IS NULL OR {_parse_json_sql(json, {})}.error IS NULL"
    )
    is_valid = f"{has_sentinel} AND ({is_well_formed})"
    field_exprs = [
        f"{field.finish.format(_field_path_sql('_object', field.path), _field_path_sql('_typed', field.path))} AS {name}"
        for name, field in fields.items()
    ]
    parsed = with_columns_once(df, _parsed=expr(_parse_json_sql(json, path_types)))
    validated = with_columns_once(
        parsed,
        _object=expr(f"IF({is_valid}, get(_parsed.{_SENTINEL_KEY}, 0), NULL)"),
        _typed=expr(_type_probe_sql(json, fields)),
    )
    columns_to_drop = [
        "_parsed",
        "_object",
        "_typed",
        *(name for name in df.columns if name in fields),
    ]
    return validated.selectExpr(
        f"* EXCEPT ({', '.join(columns_to_drop)})", *field_exprs
    )


def extract_json_array(
    df: DataFrame, json: str, name: str, field_factory=elements
) -> DataFrame:
    """Add the top-level JSON array in ``json`` as column ``name``, or null for any other input."""
    return extract_json_fields(df, json, {name: field_factory()})


def _parse_json_sql(json: str, path_types: Mapping[tuple[str, ...], str]) -> str:
    """Build SQL that parses ``json`` wrapped in an array with a trailing sentinel.

    The sentinel is the second element only if the document has no trailing content.
    """
    closing_char, sentinel = (
        ("]", f'["{_SENTINEL_KEY}"]')
        if _is_array(path_types)
        else ("}", f'{{"{_SENTINEL_KEY}":true}}')
    )
    # Most malformed JSON is truncated, which is far cheaper to detect here than via an exception.
    is_terminated = rf"{json} LIKE '%{closing_char}' OR trim(TRAILING ' \t\r\n' FROM {json}) LIKE '%{closing_char}'"
    wrapped = f"""concat('{{"{_SENTINEL_KEY}":[', {json}, ',{sentinel}]}}')"""
    schema = f"{_SENTINEL_KEY} array<{_build_schema({**path_types, (_SENTINEL_KEY,): 'boolean'})}>, error string"
    return f"from_json(IF({is_terminated}, {wrapped}, NULL), {schema!r}, {_STRICT_JSON_OPTIONS})"


def _is_array(path_types: Mapping[tuple[str, ...], str]) -> bool:
    return path_types.get((), "").startswith("array")


def _type_probe_sql(json: str, fields: Mapping[str, Field]) -> str:
    string_fields = [field for field in fields.values() if field.strings]
    if not string_fields:
        return "NULL"
    root = f"get(_parsed.{_SENTINEL_KEY}, 0)"
    string_exprs = ", ".join(
        field.strings.format(_field_path_sql(root, field.path))
        for field in string_fields
    )
    path_types = {
        field.path: "variant".join(field.parsed_as.rsplit("string", 1))
        for field in string_fields
    }
    is_ambiguous = (
        rf"concat_ws('\n', '', {string_exprs}, '') RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"
    )
    return f"IF({is_ambiguous}, get({_parse_json_sql(json, path_types)}.{_SENTINEL_KEY}, 0), NULL)"


def _build_schema(path_types: Mapping[tuple[str, ...], str]) -> str:
    """Build a nested DDL schema from a mapping of field paths to data types."""
    if () in path_types:
        return path_types[()]
    children: dict[str, dict] = {}
    for (key, *subpath), dtype in path_types.items():
        children.setdefault(key, {})[tuple(subpath)] = dtype
    return f"struct<{','.join(f'`{key}`:{_build_schema(child_types)}' for key, child_types in children.items())}>"


def _field_path_sql(root: str, path: tuple[str, ...]) -> str:
    return ".".join([root, *(f"`{key}`" for key in path)])


def _string_or_null_sql(value: str, variant: str) -> str:
    return f"IF(schema_of_variant({variant}) != 'STRING', NULL, {value})"


def _last_value_sql(map_sql: str) -> str:
    return f"element_at(map_values({map_sql}), -int(array_position(reverse(map_keys({map_sql})), k)))"


def _deduplicate_keys_sql(value_sql: str, passthrough_condition: str = "true") -> str:
    """Build SQL that deduplicates the keys of map ``{0}``, using ``value_sql`` for each key ``k``.

    The map is left unchanged if its keys are already distinct and ``passthrough_condition`` holds.
    """
    distinct_keys = "array_distinct(map_keys({0}))"
    rebuilt = f"map_from_arrays({distinct_keys}, transform({distinct_keys}, k -> {value_sql}))"
    return f"IF({passthrough_condition} AND size({distinct_keys}) = size({{0}}), {{0}}, {rebuilt})"
