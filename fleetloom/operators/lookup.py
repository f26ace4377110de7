"""Point lookups on sorted Parquet files without a full scan.

Parquet stores min/max statistics for each page, and Spark skips the pages that a pushed-down
filter excludes. A join provides no such filter, so a bounded number of lookup values is collected
and inlined as a literal predicate.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fleetloom.operators.joins import broadcast_if_small, skew_join

ROWS_PER_PAGE = 500
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(ROWS_PER_PAGE)}

_MAX_LITERAL_VALUES = 512
# For longer IN lists, only the min and max values are checked against page statistics.
_VALUES_PER_LIST = 10


def lookup_rows(
    stored_df: DataFrame, stored_row_count: int, keys_df: DataFrame
) -> DataFrame:
    """Return the rows of ``stored_df`` that match a row of ``keys_df``, using null-safe equality.

    The columns of ``keys_df`` must be a prefix of the stored sort order. A small lookup reads about
    one page per candidate file, even if the first column's value spans many pages. If there are too
    many values to inline, or to skip any pages given ``stored_row_count``, this falls back to a
    full scan and semi join, which returns the same rows.
    """
    max_values = min(_MAX_LITERAL_VALUES, stored_row_count // ROWS_PER_PAGE)
    for name in keys_df.columns if max_values else ():
        values = [
            value
            for (value,) in keys_df.select(name)
            .distinct()
            .limit(max_values + 1)
            .collect()
        ]
        if len(values) > max_values or not all(map(_is_safe_to_collect, values)):
            break
        stored_df = stored_df.filter(_build_in_filter(col(name), values))
        if len(keys_df.columns) == 1:
            return stored_df
    distinct_keys_df = broadcast_if_small(keys_df.distinct())
    return skew_join(
        stored_df, distinct_keys_df, keys_df.columns, "left_semi", match_nulls=True
    )


def _is_safe_to_collect(value: object) -> bool:
    """Return whether a collected value can safely be reused as a filter literal.

    Collecting to Python drops the time zone of timestamps and replaces invalid UTF-8 with U+FFFD.
    """
    if isinstance(value, str):
        return "\N{REPLACEMENT CHARACTER}" not in value
    return isinstance(value, int | None)


def _build_in_filter(column: Column, values: list) -> Column:
    non_null_values = [value for value in values if value is not None]
    offsets = range(0, len(non_null_values), _VALUES_PER_LIST)
    predicates = [
        column.isin(non_null_values[offset : offset + _VALUES_PER_LIST])
        for offset in offsets
    ]
    return reduce(or_, predicates, column.isNull() if None in values else lit(False))
