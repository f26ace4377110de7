"""Small-file compaction that leaves a table's rows unchanged."""

import json
import re
from collections.abc import Callable, Sequence
from itertools import accumulate, count
from math import ceil

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, pmod, struct, to_json, xxhash64

from fleetloom.sinks.footers import count_rows_in_folders
from fleetloom.sinks.keyed import KeyedTable
from fleetloom.sinks.tables import (
    PARTITION_COLUMN,
    Table,
    filed_under,
    partition_value_from_path,
)

TARGET_FILE_MB = 128.0

_COMPACTED = "compacted"
_FOLDERS_PER_BUNDLE = 32


def get_file_stats(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return the data file count and total bytes for each partition value in ``folders``."""
    files_df = spark.read.format("binaryFile").load(
        list(folders), recursiveFileLookup=True
    )
    stats_df = files_df.groupBy(partition_value_from_path("path")).agg(
        F.count("*"), F.sum("length")
    )
    return {
        partition: (num_files, size)
        for partition, num_files, size in stats_df.collect()
    }


def compact(table: Table, target_file_mb: float = TARGET_FILE_MB) -> int:
    """Compact partitions with too many files for their size and return the rewritten row count.

    The new files are committed only if they contain the same rows. Partitions with no writes since
    their last compaction are skipped. A keyed table first has its deltas merged into the base.
    """
    merged_count = table.fold() if isinstance(table, KeyedTable) else 0
    folders = table.folders()
    uncompacted = {
        filed_under(folder)
        for folder in folders
        if f"-{_COMPACTED}/" not in f"{folder}/"
    }
    target_counts = {
        partition: target_count
        for partition, (num_files, size) in get_file_stats(
            table.location.spark, folders
        ).items()
        if partition in uncompacted
        and num_files > (target_count := ceil(size / (target_file_mb * 2**20)))
    }
    if not target_counts:
        return merged_count

    def repartition(df: DataFrame) -> DataFrame:
        """Repartition to one task per target file."""
        if isinstance(table, KeyedTable):
            keys = table.keys()
            return df.repartitionByRange(
                sum(target_counts.values()), *keys
            ).sortWithinPartitions(*keys)
        task_ranges = dict(
            zip(
                target_counts,
                zip(
                    accumulate(target_counts.values(), initial=0),
                    target_counts.values(),
                ),
            )
        )
        partition = partition_value_from_path("_metadata.file_path")
        task_range = from_json(lit(json.dumps(task_ranges)), "map<string, array<int>>")[
            partition
        ]
        task_id = task_range[0] + pmod(
            F.hash("_metadata.file_path", "_metadata.row_index"), task_range[1]
        )
        output_df = df.withColumns({PARTITION_COLUMN: partition, "_task": task_id})
        output_df = output_df.repartitionById(
            sum(target_counts.values()), "_task"
        ).drop("_task")
        return output_df if all(target_counts) else output_df.drop(PARTITION_COLUMN)

    input_folders = [
        folder for folder in folders if filed_under(folder) in target_counts
    ]
    if isinstance(table, KeyedTable):
        # Range partitioning samples its input first, so an observed checksum would double-count rows.
        return table.rearrange(input_folders, repartition, _COMPACTED, _verify_rewrite)
    return _rewrite_single_pass(table, input_folders, repartition)


def compact_appends(table: Table) -> None:
    """Apply tiered compaction to limit the folders of an unpartitioned, append-heavy table.

    Every 32 appends are merged into one bundle, every 32 bundles into a next-level bundle, and so
    on. Each row is rewritten only once per level, which keeps write amplification low.
    """
    for level in count():
        suffix = f"-bundle{level}" if level else ""
        level_folders = [
            folder
            for folder in table.folders()
            if re.search(f"/write-[0-9a-f]+{suffix}$", folder)
        ]
        if len(level_folders) < _FOLDERS_PER_BUNDLE:
            return
        if not level:
            # Readers of the folders superseded by the previous compaction have had time to finish.
            table.free_superseded()
        table.rearrange(
            level_folders,
            lambda df: df.hint("rebalance"),
            f"bundle{level + 1}",
            _verify_rewrite,
        )


def _rewrite_single_pass(
    table: Table, folders: Sequence[str], repartition: Callable[[DataFrame], DataFrame]
) -> int:
    """Rewrite ``folders``, computing the source checksum in the same scan, before the shuffle."""
    observation = Observation()
    expected_count = count_rows_in_folders(table.location.spark, {"old": folders})[
        "old"
    ]

    def observe_and_repartition(old: DataFrame) -> DataFrame:
        return repartition(old.observe(observation, *_checksum_columns()))

    def verify(old: DataFrame, new: DataFrame) -> None:
        # Retried tasks double-count rows, so use the observed checksum only if the row count matches.
        is_checksum_valid = (
            expected_count > 0 and observation.get["rows"] == expected_count
        )
        _verify_rewrite(old, new, observation.get if is_checksum_valid else None)

    return table.rearrange(folders, observe_and_repartition, _COMPACTED, verify)


def _verify_rewrite(
    old: DataFrame, new: DataFrame, old_digest: dict | None = None
) -> None:
    old_digest = old_digest or old.agg(*_checksum_columns()).first().asDict()
    if old_digest != new.agg(*_checksum_columns()).first().asDict():
        raise RuntimeError(
            "The rewritten files do not hold the same rows; the table is unchanged"
        )


def _checksum_columns() -> list[Column]:
    row_json = to_json(
        struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    hash_sum = F.sum(xxhash64(row_json).cast("decimal(38, 0)"))
    return [F.count("*").alias("rows"), hash_sum.alias("hashes")]
