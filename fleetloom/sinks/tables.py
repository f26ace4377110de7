"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves nothing to read if the job fails halfway, and is not
possible at all when the new rows are derived from the old. So every write goes to a new folder,
and a small version file, created last, lists the folders that now make up the table. A table
supports one writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, lit, regexp_extract
from pyspark.sql.types import StructType

from fleetloom.location import Location
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import materialize

PARTITION_COLUMN = "filed_on"
# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER_PATTERN = f".*/(write-[^/]+(?:/{PARTITION_COLUMN}=([^/]+))?)/"

# Positions of rows to delete are grouped by file block, which keeps each array short to search.
_BLOCK_COLUMNS = ["_in_file", "_in_block"]
_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table on ``by``, such as a date, so that a write can skip most partitions.

    With ``follows_key``, the partition value depends only on the merge key, so a merge can prune
    partitions without a key lookup. Otherwise the lookup skips rows matching the SQL predicate
    ``final``. With ``apart``, new rows are written to separate files per value of that column.
    """

    by: Column
    follows_key: bool = False
    final: str = "false"
    apart: Column | None = None


class Table:
    """A versioned Parquet table. Writes return the number of rows written.

    ``progress`` is job-defined metadata on what a write covered, such as merged pulls or a batch
    ID. It is committed atomically with the rows, which makes replays idempotent.
    """

    _file_options: Mapping[str, str] | None = None

    def __init__(
        self,
        location: Location,
        partition_spec: PartitionSpec | None,
        own_writes: list[Location],
        after_commit: Callable[["Table"], None] = lambda _: None,
    ):
        self.location = location
        self.filing = partition_spec
        self._own_writes = own_writes
        self._after_commit = after_commit

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which is the number of commits."""
        return int(
            (self.location.last_name("versions/*.json") or "0").removesuffix(".json")
        )

    def schema(self) -> StructType:
        """Return the committed schema."""
        return StructType.fromJson(self._committed()["schema"])

    def is_one_write(self) -> bool:
        """Return whether all current files come from the last write, and so have every column."""
        return not self._committed()["kept"]

    def progress(self) -> dict:
        """Return the progress metadata of the last commit, or an empty dict for a new table."""
        return self._current().get("progress", {})

    def folders(self) -> list[str]:
        """Return the paths of the plain Parquet folders in the current version."""
        return [
            (self.location / folder).path
            for folder in get_version_folders(self._committed())
        ]

    def read(self) -> DataFrame:
        """Read the current version. Later writes don't affect the returned DataFrame."""
        version = self._committed()
        return self._read(version, get_version_folders(version))

    def read_from(self, day: date) -> DataFrame:
        """Read a date-partitioned table from ``day`` onwards, including the null partition."""
        version = self._committed()
        return self._read(
            version, _filter_folders_since(get_version_folders(version), day)
        )

    def replace(self, rows: DataFrame, progress: Mapping | None = None) -> int:
        """Overwrite the table with ``rows``."""
        return self.prepare_replace(rows, progress)()

    def prepare_replace(
        self, rows: DataFrame, progress: Mapping | None = None
    ) -> Callable[[], int]:
        """Stage ``rows`` and return a function that commits them as a full overwrite."""
        return self._write({"number": self.version()}, rows, [], progress)

    def replace_from(self, day: date, rows: DataFrame) -> int:
        """Overwrite the partitions that ``read_from`` selects with ``rows``."""
        version = self._current()
        earlier_folders = set(get_version_folders(version)) - set(
            _filter_folders_since(get_version_folders(version), day)
        )
        return self._write(version, rows, sorted(earlier_folders), None)()

    def append(self, rows: DataFrame, progress: Mapping | None = None) -> int:
        """Append ``rows``. Columns missing from either side are read as null."""
        version = self._current()
        if version:
            rows = self._read(version, []).unionByName(rows, allowMissingColumns=True)
        return self._write(version, rows, get_version_folders(version), progress)()

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Mapping | None = None,
    ) -> int:
        """Upsert ``updates_df``, reducing the union of existing and new rows with ``merge_fn``.

        ``merge_fn`` must handle each value of the non-null ``keys`` independently, since it only
        receives the folders that contain an incoming key.
        """
        version = self._current()
        folders = affected_folders = get_version_folders(version)
        if len(folders) > 1:
            updates_df = materialize(updates_df)
            affected_folders = self._folders_holding(version, updates_df, keys)
        if affected_folders:
            updates_df = self._read(version, affected_folders).unionByName(
                updates_df, allowMissingColumns=True
            )
        unaffected_folders = sorted(set(folders) - set(affected_folders))
        return self._write(
            version, merge_fn(updates_df), unaffected_folders, progress
        )()

    def delete(self, keys: DataFrame) -> int:
        """Delete the rows that match a row of ``keys``, rewriting only the affected folders.

        Only the key columns are joined, to find the positions of those rows in their files. The
        remaining rows keep their partitioning, so they are not shuffled if the positions are small
        enough to broadcast, and are shuffled only once otherwise.
        """
        version = self._committed()
        affected_folders = self._folders_holding(version, keys, keys.columns)
        unaffected_folders = sorted(
            set(get_version_folders(version)) - set(affected_folders)
        )
        stored = self._read(version, affected_folders)
        positions_df = _find_row_positions(stored, keys)
        partition_values = sorted(set(map(filed_under, affected_folders)))
        if not (self.filing and all(partition_values)):
            return self._write(
                version,
                _drop_rows_at_positions(stored, positions_df),
                unaffected_folders,
                version["progress"],
            )()
        written, total = [], 0
        for value in partition_values:
            partition_df = self._read(
                version,
                [folder for folder in affected_folders if filed_under(folder) == value],
            )
            folders, count = self._store(
                _drop_rows_at_positions(partition_df, positions_df), [], under=value
            )
            written += folders
            total += count
        self._commit(
            version, stored.schema, unaffected_folders, written, version["progress"]
        )
        return total

    def rearrange(
        self,
        paths: Sequence[str],
        repartition_fn: Callable[[DataFrame], DataFrame],
        label: str,
        validate_fn: Callable[[DataFrame, DataFrame], None],
    ) -> int:
        """Rewrite a subset of ``folders`` to a labelled folder, as laid out by ``repartition_fn``.

        ``validate_fn`` receives the old and the new rows, and can raise to abort the commit.
        """
        version = self._committed()
        selected_folders = [
            path.removeprefix(f"{self.location.path}/") for path in paths
        ]
        repartitioned_df = repartition_fn(
            original_df := self._read(version, selected_folders)
        )
        written, count = self._store(
            repartitioned_df,
            [PARTITION_COLUMN] if PARTITION_COLUMN in repartitioned_df.columns else [],
            f"-{label}",
        )
        validate_fn(original_df, self._read(version, written))
        kept = sorted(set(get_version_folders(version)) - set(selected_folders))
        self._commit(version, original_df.schema, kept, written, version["progress"])
        return count

    def superseded(self) -> list[str]:
        """List unreferenced folder paths for a retention policy. Call while no job is writing."""
        partitioned = set(self.location.matches(f"write-*/{PARTITION_COLUMN}=*"))
        unpartitioned = set(self.location.matches("write-*")) - {
            folder.partition("/")[0] for folder in partitioned
        }
        unreferenced = (partitioned | unpartitioned) - set(
            get_version_folders(self._current())
        )
        return [(self.location / folder).path for folder in sorted(unreferenced)]

    def free_superseded(self) -> list[str]:
        """Delete the superseded folders that the running job wrote, and return the others."""
        unreferenced = set(self.superseded())
        # A write folder is listed after its partitions, so it is empty once they are all deleted.
        for folder in list(self._own_writes):
            is_write_folder = folder.parent.path == self.location.path
            if folder.path in unreferenced or (
                is_write_folder and not folder.names("[^_.]*")
            ):
                folder.remove()
                self._own_writes.remove(folder)
        return self.superseded()

    def _folders_holding(
        self, version: dict, rows: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        partition_spec = self.filing
        if partition_spec and partition_spec.follows_key:
            partition_values = (
                rows.select(partition_spec.by.cast("string")).distinct().collect()
            )
            target_partitions = {
                value or _NULL_PARTITION for (value,) in partition_values
            }
            return [
                folder
                for folder in get_version_folders(version)
                if filed_under(folder) in target_partitions
            ]
        skip_predicate = partition_spec.final if partition_spec else "false"
        candidates_df = self._read(
            version, self._possible_folders(version, rows.select(*keys))
        )
        stored_keys_df = candidates_df.filter(f"NOT ({skip_predicate})").select(
            *keys, source_folder_column().alias("_in")
        )
        matched_df = stored_keys_df.join(
            broadcast_if_small(rows.select(*keys).distinct()), list(keys), "left_semi"
        )
        return [row[0] for row in matched_df.select("_in").distinct().collect()]

    def _possible_folders(self, version: dict, keys: DataFrame) -> list[str]:
        return get_version_folders(version)

    def _read(self, version: dict, folders: Sequence[str]) -> DataFrame:
        reader = self.location.spark.read.schema(StructType.fromJson(version["schema"]))
        paths = [(self.location / folder).path for folder in folders]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(
        self,
        previous_version: dict,
        rows: DataFrame,
        kept: list[str],
        progress: Mapping | None,
    ) -> Callable[[], int]:
        """Write a new folder and return a function that commits it."""
        output_df, split_by = rows, {}
        if self.filing:
            partition_exprs = {
                PARTITION_COLUMN: self.filing.by,
                "apart": self.filing.apart,
            }
            split_by = {
                name: expr for name, expr in partition_exprs.items() if expr is not None
            }
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = rows.withColumns(split_by).hint("rebalance", *split_by)
        written, count = self._store(output_df, list(split_by), even_if_empty=not kept)

        def commit() -> int:
            self._commit(previous_version, rows.schema, kept, written, progress)
            return count

        return commit

    def _store(
        self,
        rows: DataFrame,
        split_by: list[str],
        label: str = "",
        even_if_empty: bool = True,
        under: str = "",
    ) -> tuple[list[str], int]:
        """Write data files. A single partition (``under``) needs no ``split_by``, so no sort."""
        name = f"write-{uuid4().hex}{label}"
        target = self.location / name
        is_partitioned = bool(split_by or under)
        output_location = target / f"{PARTITION_COLUMN}={under}" if under else target
        count = write_counted(
            rows, output_location, split_by, options=self._file_options
        )
        if not count and (is_partitioned or not even_if_empty):
            target.remove()
            return [], 0
        partition_folders = (
            [
                f"{name}/{partition}"
                for partition in target.names(f"{PARTITION_COLUMN}=*")
            ]
            if is_partitioned
            else []
        )
        self._own_writes += [
            self.location / folder for folder in (*partition_folders, name)
        ]
        return partition_folders if is_partitioned else [name], count

    def _commit(
        self,
        previous_version: dict,
        schema: StructType,
        kept: list,
        written: list,
        progress: Mapping | None,
    ) -> None:
        version = {
            "number": previous_version.get("number", 0) + 1,
            "schema": schema.jsonValue(),
            "kept": kept,
            "written": written,
            "progress": dict(progress or {}),
        }
        self._version_file(f"{version['number']:010}.json").create_text(
            json.dumps(version)
        )
        self._after_commit(self)

    def _version_file(self, name: str) -> Location:
        return self.location / "versions" / name

    def _current(self) -> dict:
        latest_file = self.location.last_name("versions/*.json")
        return (
            json.loads(self._version_file(latest_file).read_text())
            if latest_file
            else {}
        )

    def _committed(self) -> dict:
        if version := self._current():
            return version
        raise FileNotFoundError(f"No table has been written at {self.location.path}")


def write_counted(
    rows: DataFrame,
    target: Location,
    split_by: Sequence[str] = (),
    file_type: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> int:
    """Write ``rows`` to a new folder, partitioned by ``split_by``, and return the row count."""
    observation = Observation()
    writer = rows.observe(observation, F.count(lit(1)).alias("rows")).write
    writer.save(
        target.path,
        format=file_type,
        partitionBy=list(split_by) or None,
        **(options or {}),
    )
    return observation.get["rows"]


def get_version_folders(version: dict) -> list[str]:
    """Return the folders listed in a version file, relative to the table root."""
    return version.get("kept", []) + version.get("written", [])


def source_folder_column() -> Column:
    """Return each row's relative source folder. Rows must come directly from the table's files."""
    return regexp_extract("_metadata.file_path", _FOLDER_PATTERN, 1)


def filed_under(folder: str) -> str:
    """Return a folder's partition value as a string, empty if the table is unpartitioned."""
    return folder.rpartition("/")[2].partition(f"{PARTITION_COLUMN}=")[2]


def partition_value_from_path(path_column: str) -> Column:
    """Extract the partition value from a column of data file paths, empty if unpartitioned."""
    return regexp_extract(path_column, _FOLDER_PATTERN, 2)


def _with_row_positions(stored: DataFrame) -> DataFrame:
    return stored.selectExpr(
        "*",
        "_metadata.file_path AS _in_file",
        f"_metadata.row_index DIV {_ROWS_PER_BLOCK} AS _in_block",
        f"int(_metadata.row_index % {_ROWS_PER_BLOCK}) AS _place",
    )


def _find_row_positions(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the positions (``_places``) of the rows matching ``keys``, grouped by file block."""
    matched_df = skew_join(
        _with_row_positions(stored), broadcast_if_small(keys), keys.columns, "left_semi"
    )
    positions_df = matched_df.groupBy(*_BLOCK_COLUMNS).agg(
        collect_list("_place").alias("_places")
    )
    return broadcast_if_small(positions_df)


def _drop_rows_at_positions(stored: DataFrame, positions_df: DataFrame) -> DataFrame:
    is_deleted = array_contains("_places", col("_place"))
    remaining_df = skew_join(
        _with_row_positions(stored),
        positions_df,
        _BLOCK_COLUMNS,
        "left_anti",
        is_deleted,
    )
    return remaining_df.drop(*_BLOCK_COLUMNS, "_place")


def _filter_folders_since(folders: list[str], day: date) -> list[str]:
    # The null partition's name sorts after all dates, so it is always included.
    return [folder for folder in folders if filed_under(folder) >= day.isoformat()]
