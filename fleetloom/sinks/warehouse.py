"""The root folder that jobs write to, and the layout of its outputs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetloom.location import Location
from fleetloom.session import materialize, get_checkpoint_dir
from fleetloom.sinks.indexed import IndexedTable
from fleetloom.sinks.keyed import KEYS_FILE, KeyedTable, UnkeyedTable
from fleetloom.sinks.ledger import Ledger, read_entries
from fleetloom.sinks.retention import vacuum_stale_copies
from fleetloom.sinks.snapshots import SnapshotStore, Source
from fleetloom.sinks.tables import PartitionSpec, Table
from fleetloom.sinks.views import move_names
from fleetloom.sources.landing import filter_by_pulls, collect_pull_times


class Warehouse:
    """Tables, snapshots, models, stream checkpoints and the ledger under one root.

    Without a root, a job runs as a one-off in a new folder of the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(
            spark, str(root or f"{get_checkpoint_dir(spark)}/warehouse-{uuid4().hex}")
        )
        self.is_one_off = not root
        self._own_writes: list[Location] = []

    def table(self, name: str, partition_spec: PartitionSpec | None = None) -> Table:
        """The table named ``layer.table``, such as 'marts.devices'."""
        location = self._table_location(name)
        table_cls = KeyedTable if (location / KEYS_FILE).exists() else UnkeyedTable
        return table_cls(location, partition_spec, self._own_writes, move_names)

    def keyed_table(self, name: str) -> KeyedTable:
        """Return a table that is written by upserts."""
        return KeyedTable(
            self._table_location(name), None, self._own_writes, move_names
        )

    def indexed_table(
        self, name: str, partition_spec: PartitionSpec | None = None
    ) -> IndexedTable:
        """Return a table that uses Bloom filters for key lookups."""
        return IndexedTable(
            self._table_location(name), partition_spec, self._own_writes, move_names
        )

    def table_names(self) -> list[str]:
        """List the names of all tables that have been written."""
        version_folders = (self.root / "tables").matches("*/[^_]*/versions")
        return [
            path.removesuffix("/versions").replace("/", ".") for path in version_folders
        ]

    def replace_table(self, name: str, df: DataFrame, job_name: str) -> DataFrame:
        """Overwrite a table in its own run, which logs its stale copies, and return the rows."""
        table = self.table(name)
        with self.run() as ledger:
            with ledger.step(job_name, "replace_table") as step:
                step.row_count = table.replace(df)
            vacuum_stale_copies(table, ledger, job_name)
        return table.read()

    def snapshots(self, source: Source, file_type: str = "parquet") -> SnapshotStore:
        """Return the store of dated snapshots for ``source``."""
        return SnapshotStore(self.root / "snapshots", source, file_type)

    def quarantine(self, name: str, rejected_df: DataFrame) -> int:
        """Append rejected rows to 'quarantine.<name>', skipping those an earlier attempt wrote.

        Only stored rows from the same pulls are read to check for duplicates.
        """
        table = self.table(f"quarantine.{name}")
        if table.exists():
            rejected_df = materialize(rejected_df)
            rejected_df = rejected_df.exceptAll(
                filter_by_pulls(table.read(), collect_pull_times(rejected_df))
            )
        return table.append(rejected_df)

    def ledger(self, clock: datetime | None = None) -> Ledger:
        """Return the ledger for the run with timestamp ``clock``, or for a new run starting now."""
        return Ledger(self.root / "ledger", clock or datetime.now(UTC))

    @contextmanager
    def run(self, clock: datetime | None = None) -> Iterator[Ledger]:
        """Yield the run's ``ledger`` and roll it up on success, unless the run is a one-off."""
        ledger = self.ledger(clock)
        yield ledger
        if not self.is_one_off:
            ledger.roll_up()

    def ledger_entries(
        self, since: date = date.min, until: date = date.max
    ) -> DataFrame:
        """Return the ledger entries of all runs whose timestamp falls in the date range."""
        return read_entries(self.root / "ledger", since, until)

    def _table_location(self, name: str) -> Location:
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"A table name has the form layer.table, not {name!r}")
        return self.root / "tables" / name.replace(".", "/")
