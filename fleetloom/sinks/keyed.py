"""Merge-on-read tables with one current row per key, where an upsert writes only the changed rows.

The first folder is the *base*. Each later write appends its changes as a *delta*, and reads return
the latest change per key. Deltas are compacted together once enough accumulate, and into the base
once they outgrow it. A row is therefore rewritten only when its folder doubles in size.
Files are sorted by key, so that lookups of a few keys can skip unrelated data.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetloom.operators.dedupe import latest_per_key
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.operators.lookup import SMALL_PAGE_OPTIONS, lookup_rows
from fleetloom.session import materialize_with_totals
from fleetloom.sinks.tables import Table, get_version_folders

KEYS_FILE = "keys.json"
CHANGE_COLUMN = "_change"
TOMBSTONE_COLUMN = "_removed"

_FOLDERS_PER_COMPACTION = 8
_SINGLE_TASK_MAX_ROWS = 50_000
_FOLDER_ROWS_KEY = "folder_rows"


class KeyedTable(Table):
    """A table modified only through ``upsert``. Null is treated as a regular key value."""

    _file_options = SMALL_PAGE_OPTIONS

    def keys(self) -> list[str]:
        """Return the key columns that uniquely identify a row."""
        return json.loads((self.location / KEYS_FILE).read_text())

    def read(self) -> DataFrame:
        """Return the current rows. The base is not shuffled if the delta keys can be broadcast."""
        version = self._committed()
        return _drop_tombstones(self._resolved(version, get_version_folders(version)))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_df`` on the leading key columns it contains."""
        version, keys = self._committed(), self.keys()
        if not (
            key_prefix := list(takewhile(lambda key: key in lookup_df.columns, keys))
        ):
            raise ValueError(
                f"A look-up needs at least the first key column, {keys[0]}"
            )
        existing_df = self._read(version, get_version_folders(version))
        row_count = sum(version["progress"][_FOLDER_ROWS_KEY])
        matched_df = lookup_rows(existing_df, row_count, lookup_df.select(*key_prefix))
        return _drop_tombstones(latest_per_key(matched_df, keys, [CHANGE_COLUMN]))

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        progress: Mapping | None = None,
        removed: str = "false",
    ) -> int:
        """Insert or replace rows by key. ``df`` must contain at most one row per key.

        Rows matching the SQL condition ``removed`` become tombstones that delete their key.
        """
        self._declare(list(keys))
        version = self._current()
        metadata_columns = {
            CHANGE_COLUMN: lit(self.version() + 1),
            TOMBSTONE_COLUMN: expr(f"({removed}) IS TRUE"),
        }
        delta_df = df.withColumns(metadata_columns)
        if version:
            delta_df = self._read(version, []).unionByName(
                delta_df, allowMissingColumns=True
            )
        row_count = self._add(
            version,
            _sort_by_keys(delta_df, keys),
            len(get_version_folders(version)),
            progress,
        )
        if num_folders := _count_folders_to_compact(self.progress()[_FOLDER_ROWS_KEY]):
            # Readers of the folders superseded by the previous compaction have had time to finish.
            self.free_superseded()
            self.fold(num_folders)
        return row_count

    def fold(self, num_folders: int | None = None) -> int:
        """Compact the latest ``num_folders`` folders (default all) into one, deduplicated by key."""
        version = self._committed()
        folders = get_version_folders(version)
        if len(folders) == 1:
            return 0
        num_retained = len(folders) - (num_folders or len(folders))
        merged_df = self._resolved(version, folders[num_retained:])
        # Tombstones must be retained while an older folder may still contain their keys.
        merged_df = (
            merged_df if num_retained else merged_df.filter(~col(TOMBSTONE_COLUMN))
        )
        return self._add(
            version, merged_df.orderBy(*self.keys()), num_retained, version["progress"]
        )

    def _resolved(self, version: dict, folders: Sequence[str]) -> DataFrame:
        base_df = self._read(version, folders[:1])
        if len(folders) == 1:
            return base_df
        keys = self.keys()
        delta_df = self._read(version, folders[1:])
        changed_keys_df = broadcast_if_small(delta_df.select(*keys).distinct())
        unchanged_df = skew_join(
            base_df, changed_keys_df, keys, "left_anti", match_nulls=True
        )
        return unchanged_df.unionByName(latest_per_key(delta_df, keys, [CHANGE_COLUMN]))

    def _add(
        self, version: dict, df: DataFrame, num_retained: int, progress: Mapping | None
    ) -> int:
        """Commit the first ``num_retained`` folders followed by a new folder containing ``df``."""
        new_folders, row_count = self._store(df, [], even_if_empty=not num_retained)
        row_counts = version.get("progress", {}).get(_FOLDER_ROWS_KEY, [])[
            :num_retained
        ] + [row_count] * len(new_folders)
        retained_folders = get_version_folders(version)[:num_retained]
        self._commit(
            version,
            df.schema,
            retained_folders,
            new_folders,
            {**(progress or {}), _FOLDER_ROWS_KEY: row_counts},
        )
        return row_count

    def _declare(self, keys: list[str]) -> None:
        if not (self.location / KEYS_FILE).exists():
            if self.exists():
                raise ValueError(
                    f"The table at {self.location.path} was not written by key"
                )
            (self.location / KEYS_FILE).create_text(json.dumps(keys))
        elif self.keys() != keys:
            raise ValueError(f"The table's keys are {self.keys()}, not {keys}")

    def _write(self, *_):
        raise TypeError(f"The table at {self.location.path} changes only by upsert")


class UnkeyedTable(Table):
    """A table that had no keys when opened. A new table may become keyed by a later upsert."""

    def read(self) -> DataFrame:
        """Return the current rows, reading as a keyed table if keys have since been declared."""
        if (self.location / KEYS_FILE).exists():
            return KeyedTable(self.location, None, []).read()
        return super().read()


def _sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ``df`` by key, checkpointing first so that sort sampling does not compute it twice."""
    df, totals = materialize_with_totals(df, count="count(*)")
    if totals["count"] <= _SINGLE_TASK_MAX_ROWS:
        return df.coalesce(1).sortWithinPartitions(*keys)
    return df.orderBy(*keys)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(TOMBSTONE_COLUMN)).drop(CHANGE_COLUMN, TOMBSTONE_COLUMN)


def _count_folders_to_compact(row_counts: Sequence[int]) -> int:
    """Count the trailing folders to compact, from the first no larger than all later ones combined."""
    if len(row_counts) > 2 and sum(row_counts[1:]) >= 2 * row_counts[0]:
        return len(row_counts)
    for index, row_count in enumerate(row_counts[: 1 - _FOLDERS_PER_COMPACTION]):
        if row_count <= sum(row_counts[index + 1 :]):
            return len(row_counts) - index
    return 0
