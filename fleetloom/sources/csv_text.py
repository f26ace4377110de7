"""Parsing of CSV files that were landed as raw text, one file per row.

Spark's CSV reader takes paths, and ``from_csv`` parses a single record without exposing its field
count. So the text is split on delimiters outside quotes, following RFC 4180.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from fleetloom.functions.times import iso_date
from fleetloom.operators.costly import repartition_for_parsing, with_columns_once

_BYTE_ORDER_MARK = chr(0xFEFF)
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\n|\z)"

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
BOOLEAN_PATTERN = r"(?i)^(true|false)\z"


def parse_csv_records(
    files_df: DataFrame, text_column: str, expected_header: Sequence[str]
) -> DataFrame:
    """Explode ``text_column`` into one row per CSV record, skipping the header and blank lines.

    Replaces the column with a 1-based ``record_no``, the raw ``record``, its ``fields`` and a
    ``problem``, which is 'wrong_header', 'wrong_field_count', or null for a valid record. A header
    that differs from ``expected_header`` is also returned, as record 0.
    """
    content = regexp_replace(text_column, "^" + _BYTE_ORDER_MARK, "")
    header_fields = _split_fields(
        _strip_carriage_return(regexp_extract(content, _RECORD_PATTERN, 1))
    )
    checked_df = (
        repartition_for_parsing(files_df)
        .withColumns(
            {
                "_known": header_fields == lit(list(expected_header)),
                "_records": regexp_extract_all(content, lit(_RECORD_PATTERN)),
            }
        )
        .drop(text_column)
    )
    error_reason = when(~col("_known"), "wrong_header").when(
        size("fields") != len(expected_header), "wrong_field_count"
    )
    records_df = (
        checked_df.select(
            "*", posexplode_outer("_records").alias("record_no", "record")
        )
        .filter(r"IF(record_no = 0, NOT _known, record NOT IN ('', '\r'))")
        .withColumn("record", _strip_carriage_return(col("record")))
    )
    parsed_df = with_columns_once(records_df, fields=_split_fields(records_df.record))
    return parsed_df.withColumn("problem", error_reason).drop("_known", "_records")


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a raw field to SQL type ``data_type``, returning null if it is empty or malformed."""
    if data_type == "string":
        return nullif(field, lit(""))
    if data_type == "date":
        return iso_date(field)
    pattern = {"bigint": INTEGER_PATTERN, "boolean": BOOLEAN_PATTERN}.get(
        data_type, DECIMAL_PATTERN
    )
    return when(field.rlike(pattern), field).try_cast(data_type)


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1"),
        lit('""'),
        lit('"'),
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
