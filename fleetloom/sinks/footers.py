"""Row counts read from Parquet footers, without scanning the data."""

from collections.abc import Mapping, Sequence
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Counting from footers requires the V2 file source and explicitly enabled aggregate pushdown.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Any explicit schema avoids a schema inference job.
_PLACEHOLDER_SCHEMA = "_none int"


def count_rows_in_folders(
    spark: SparkSession, folder_groups: Mapping[str, Sequence[str]]
) -> dict[str, int]:
    """Return the total row count of the Parquet files under each named group of folders."""
    reader = (
        _get_pushdown_session(spark)
        .read.schema(_PLACEHOLDER_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    count_dfs = [
        reader.parquet(*folders).groupBy().count().select(lit(name), "count")
        for name, folders in folder_groups.items()
    ]
    # Spark sums the footer counts, which returns null when there are no rows.
    return {
        name: count or 0 for name, count in reduce(DataFrame.union, count_dfs).collect()
    }


def count_rows_by_partition(
    spark: SparkSession, folder: str, column: str
) -> dict[int, int]:
    """Return the row count for each value of a Parquet folder's integer partition ``column``."""
    df = (
        _get_pushdown_session(spark)
        .read.schema(f"{_PLACEHOLDER_SCHEMA}, {column} long")
        .parquet(folder)
    )
    return dict(df.groupBy(column).count().collect())


@lru_cache(maxsize=1)
def _get_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a separate session so that the pushdown settings do not affect other queries."""
    session = spark.newSession()
    for key, value in _PUSHDOWN_SETTINGS.items():
        session.conf.set(key, value)
    return session
