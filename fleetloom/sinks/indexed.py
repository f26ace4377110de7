"""Tables that use Bloom filter indexes to skip folders during key lookups.

Each folder's Bloom filter is built lazily, on the first key lookup after the folder is written.
It is stored in a hidden subfolder, and the folder's rows are immutable, so it cannot go stale.
Filters only prune folders; keys in the remaining folders are then compared exactly.
"""

from collections.abc import Collection, Sequence
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from fleetloom.operators.bloom import build_bloom_filters, find_candidate_groups
from fleetloom.operators.joins import broadcast_if_small, skew_join
from fleetloom.session import run_concurrently, materialize
from fleetloom.sinks.tables import Table, source_folder_column, get_version_folders


class IndexedTable(Table):
    """A table whose merges, deletes and lookups scan only the folders that may contain the keys."""

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose non-null ``keys`` are not in the table."""
        if not (version := self._current()):
            return df
        df = materialize(df)
        lookup_df = df.select(*keys)
        if not (folders := self._possible_folders(version, lookup_df)):
            return df
        existing_df = self._read(version, folders).select(*keys)
        matched_df = existing_df.join(
            broadcast_if_small(lookup_df), list(keys), "left_semi"
        )
        return skew_join(df, matched_df, keys, "left_anti")

    def _possible_folders(self, version: dict, keys: DataFrame) -> list[str]:
        folders = get_version_folders(version)
        dtypes = dict(self._read(version, []).dtypes)
        # Hashes depend on the data type, so widening a key column requires new filters.
        key_schema = [(name, dtypes[name]) for name in keys.columns]
        filter_dir = f"_filters/{_sha256_hex(repr(key_schema))[:16]}"
        if unindexed_folders := set(folders) - self._folders_with(filter_dir):
            self._build_filters(version, unindexed_folders, keys.columns, filter_dir)
        nonempty_folders = set(folders) - self._folders_with(f"{filter_dir}/_EMPTY")
        if not nonempty_folders:
            return []
        paths = [
            (self.location / folder / filter_dir).path
            for folder in sorted(nonempty_folders)
        ]
        lookup_df = keys.select(
            *[col(name).try_cast(dtype) for name, dtype in key_schema]
        )
        candidates_df = find_candidate_groups(
            self.location.spark.read.parquet(*paths), "_folder", lookup_df
        )
        return sorted(folder for (folder,) in candidates_df.collect())

    def _folders_with(self, subpath: str) -> set[str]:
        paths = self.location.matches(f"write-*/{subpath}", f"write-*/*=*/{subpath}")
        return {path.removesuffix(f"/{subpath}") for path in paths}

    def _build_filters(
        self,
        version: dict,
        folders: Collection[str],
        keys: Sequence[str],
        filter_dir: str,
    ) -> None:
        """Write all filters to a temporary directory in one job, then move each into its folder."""
        keys_df = self._read(version, sorted(folders)).select(
            *keys, source_folder_column().alias("_folder")
        )
        filters_df = build_bloom_filters(keys_df, "_folder", keys).withColumn(
            "owner", sha2("_folder", 256)
        )
        temp_dir = self.location / f"_draft-{uuid4().hex}"
        filters_df.hint("rebalance", "owner").write.parquet(
            temp_dir.path, partitionBy="owner"
        )

        def move_filter(folder: str) -> None:
            source_dir = temp_dir / f"owner={_sha256_hex(folder)}"
            if not source_dir.exists():
                (source_dir / "_EMPTY").write_new(b"")
            source_dir.move_to(self.location / folder / filter_dir)

        if not set(temp_dir.names("owner=*")) <= {
            f"owner={_sha256_hex(folder)}" for folder in folders
        }:
            raise ValueError(
                "An indexed table must be filed by values that need no escaping"
            )
        run_concurrently(
            self.location.spark, *[partial(move_filter, folder) for folder in folders]
        )
        temp_dir.remove()


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
