"""File listings of landed tables as DataFrames, so they can be compared at scale with a join."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.sources.landing import read_landed
from fleetloom.sources.schemas import LANDED_SCHEMAS

# Spark lists each explicit path in a separate task, which is only worthwhile for a few files.
MAX_NAMED_FILES = 256

_PATH_EXPR = "_metadata.file_path AS path"
_FILE_FINGERPRINT_EXPR = (
    "xxhash64(_metadata.file_size, _metadata.file_modification_time) AS stamp"
)
_MODIFIED_MILLIS_EXPR = "unix_millis(_metadata.file_modification_time)"
_PULL_MICROS_EXPR = "unix_micros(pulled_at) AS pull"


def list_files(spark: SparkSession, landing: str, feeds: Iterable[str]) -> DataFrame:
    """List each file's ``feed``, ``path``, ``modified`` time and ``stamp`` (size/mtime hash)."""

    def list_feed_files(feed: str) -> DataFrame:
        files_df = spark.read.load(
            f"{landing}/{feed}.parquet", "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            f"'{feed}' AS feed",
            _PATH_EXPR,
            _FILE_FINGERPRINT_EXPR,
            f"{_MODIFIED_MILLIS_EXPR} AS modified",
        )

    return reduce(DataFrame.union, map(list_feed_files, feeds))


def compute_listing_digest(
    spark: SparkSession, landing: str, feeds: Iterable[str]
) -> int:
    """Return a hash that changes whenever a file of ``feeds`` is added, removed or rewritten."""
    digest = bit_xor(xxhash64("path", "stamp"))
    return list_files(spark, landing, feeds).agg(digest).first()[0] or 0


def list_pulls_by_file(feeds: Sequence[str], landed: Sequence[DataFrame]) -> DataFrame:
    """List each file's ``feed``, ``path`` and ``stamp`` per ``pull`` (epoch microseconds) in it."""
    feed_dfs = [
        df.selectExpr(
            f"'{feed}' AS feed", _PATH_EXPR, _FILE_FINGERPRINT_EXPR, _PULL_MICROS_EXPR
        )
        for feed, df in zip(feeds, landed)
    ]
    return reduce(DataFrame.union, feed_dfs).distinct()


def read_files(
    landing: str, feeds: Sequence[str], files_df: DataFrame
) -> list[DataFrame]:
    """Read each feed's listed files or, if there are too many, all files in their mtime range."""
    spark = files_df.sparkSession
    feed_paths = (
        files_df.select("feed", "path").distinct().limit(MAX_NAMED_FILES + 1).collect()
    )
    if len(feed_paths) > MAX_NAMED_FILES:
        min_modified, max_modified = files_df.agg(
            F.min("modified"), F.max("modified")
        ).first()
        is_in_range = f"{_MODIFIED_MILLIS_EXPR} >= {min_modified} AND {_MODIFIED_MILLIS_EXPR} <= {max_modified}"
        return [read_landed(spark, landing, feed).filter(is_in_range) for feed in feeds]

    def read_feed_files(feed: str) -> DataFrame:
        paths = [path for file_feed, path in feed_paths if file_feed == feed]
        if len(paths) == 1 and paths[0].endswith(f"/{feed}.parquet"):
            return read_landed(spark, landing, feed)
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths
        ]
        options = {"basePath": f"{landing}/{feed}.parquet"} if paths else {}
        return (
            spark.read.schema(LANDED_SCHEMAS[feed])
            .options(**options)
            .parquet(*escaped_paths)
        )

    return list(map(read_feed_files, feeds))


def filter_by_files(landed: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``path`` and ``pull`` appear in ``files_df``."""
    with_metadata_df = landed.selectExpr("*", _PATH_EXPR, _PULL_MICROS_EXPR)
    file_keys_df = broadcast_if_small(files_df.select("path", "pull"))
    return skew_join(
        with_metadata_df, file_keys_df, file_keys_df.columns, "left_semi"
    ).drop(*file_keys_df.columns)
