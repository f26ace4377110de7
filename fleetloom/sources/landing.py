"""The landing folder: one Parquet file or folder per feed, named ``<table>.parquet``."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetloom.location import Location
from fleetloom.sources.schemas import LANDED_SCHEMAS


def read_landed(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(
        f"{landing}/{table}.parquet"
    )


def stream_landed(
    spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a file stream, oldest files first."""
    if not Location(spark, f"{landing}/{table}.parquet").exists():
        raise FileNotFoundError(f"No table {table} in {landing}")
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob matching only that file.
    return reader.parquet(f"{landing}/{{{table}.parquet}}")


def collect_pull_times(df: DataFrame) -> list[int]:
    """Return the distinct pull times in ``df`` as epoch microseconds, oldest first.

    There is one entry per scheduled run, so the result does not grow with fleet size.
    """
    return sorted(
        pull_time
        for (pull_time,) in df.select(unix_micros("pulled_at")).distinct().collect()
    )


def filter_by_pulls(df: DataFrame, pull_times: Collection[int]) -> DataFrame:
    """Keep the rows of the given pulls. Predicate pushdown lets the scan skip all other pulls."""
    timestamps_sql = ", ".join(
        f"timestamp_micros({pull_time})" for pull_time in pull_times
    )
    return df.filter(f"pulled_at IN ({timestamps_sql})" if pull_times else "false")


def check_schema(spark: SparkSession, landing: str, table: str) -> None:
    """Raise if a declared field is missing or has a different type. Extra fields are allowed."""
    actual_types = dict(
        _iter_leaf_fields(spark.read.parquet(f"{landing}/{table}.parquet").schema)
    )
    mismatches = [
        f"{path} is {actual_types.get(path, 'missing')}, declared {expected_type}"
        for path, expected_type in _iter_leaf_fields(
            StructType.fromDDL(LANDED_SCHEMAS[table])
        )
        if actual_types.get(path) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"{table} departs from its declared schema: {'; '.join(mismatches)}"
        )


def _iter_leaf_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                field.dataType, f"{path}.{field.name}".lstrip(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        # Writers differ on whether they mark UTC timestamps as timezone-aware; both read the same.
        yield path, data_type.simpleString().removesuffix("_ntz")
