"""Staging job steps: transform, add lineage, snapshot, quarantine and replace the table."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetloom.functions.times import epoch_second
from fleetloom.plans.backlog import Backlog, find_backlog
from fleetloom.session import run_concurrently
from fleetloom.sinks.ledger import Ledger
from fleetloom.sinks.retention import vacuum_stale_copies
from fleetloom.sinks.snapshots import LINEAGE_COLUMNS, PendingSnapshots, Source
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import filter_by_pulls, collect_pull_times, read_landed
from fleetloom.sources.schemas import LANDED_SCHEMAS


@dataclass(frozen=True)
class StagingResult:
    """The number of rows a job has staged, and a ``read`` callable that loads them on demand.

    Snapshot jobs also report the landed ``pulls`` they found.
    """

    row_count: int
    read: Callable[[], DataFrame]
    pulls: Collection[int] | None = None


@dataclass(frozen=True)
class StagingJob:
    """A full-refresh job for a feed that lands in full each time and needs no snapshots.

    ``transform`` takes the landed ``inputs`` in order and returns rows with a ``pulled_at`` column.
    For feeds with several documents, ``document`` names the column that identifies each one. If a
    document yields no rows, its existing rows are retained in the table.

    ``pulled_before`` restricts the job to earlier pulls. ``rebuild`` forces the table to be
    replaced even if it is already up to date.
    """

    dataset: str
    source: Source
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    document: str = "source_subject"
    pulled_before: datetime | None = None
    rebuild: bool = False

    @property
    def name(self) -> str:
        """The job's name in the ledger."""
        return f"stage_{self.dataset}"

    @property
    def table(self) -> str:
        """The name of the job's staging table."""
        return f"staging.{self.dataset}"

    def landed(self, spark: SparkSession, landing: str) -> list[DataFrame]:
        """Read the job's landed inputs, applying the ``pulled_before`` cutoff if set."""
        input_dfs = [read_landed(spark, landing, table) for table in self.inputs]
        if not self.pulled_before:
            return input_dfs
        cutoff_filter = (
            f"pulled_at < timestamp_seconds({epoch_second(self.pulled_before)})"
        )
        return [df.filter(cutoff_filter) for df in input_dfs]

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the job's output schema."""
        empty_dfs = [
            spark.read.schema(LANDED_SCHEMAS[table]).parquet() for table in self.inputs
        ]
        return self.source.stamp(self.transform(*empty_dfs))

    def rows(self, spark: SparkSession, landing: str) -> DataFrame:
        """Compute the staged rows for all landed pulls without writing anything."""
        return self.transform(*self.landed(spark, landing))

    def stored(self, landing: str, warehouse: Warehouse) -> DataFrame:
        """Read the rows already staged for the landed pulls."""
        return warehouse.table(self.table).read()

    def run(
        self,
        landing: str,
        warehouse: Warehouse,
        ledger: Ledger,
        restage: Collection[datetime] = (),
    ) -> StagingResult:
        """Run all steps and return the staged rows with their lineage."""
        table = warehouse.table(self.table)
        with ledger.step(self.name, "replace_table") as step:
            staged = self.source.stamp(self.rows(warehouse.spark, landing))
            retained = table.exists() and table.read().join(
                staged, self.document, "left_anti"
            )
            if is_complete := not retained or retained.isEmpty():
                step.row_count = table.replace(staged)
            else:
                step.row_count, retained_count = staged.count(), retained.count()
                step.message = f"A document was missing or unreadable; kept its {retained_count} rows"
                if step.row_count:
                    table.replace(staged.unionByName(retained))
        vacuum_stale_copies(table, ledger, self.name)
        return StagingResult(
            step.row_count, table.read if is_complete else lambda: staged
        )

    def run_alone(
        self, spark: SparkSession, landing: str, root: str | None, lineage: bool = False
    ) -> DataFrame:
        """Run the job standalone against the warehouse at ``root`` and return the staged rows."""
        warehouse = Warehouse(spark, root)
        with warehouse.run() as ledger:
            staged = self.run(landing, warehouse, ledger).read()
        return staged if lineage else staged.drop(*LINEAGE_COLUMNS)


@dataclass(frozen=True)
class SnapshotJob(StagingJob):
    """An incremental job that writes a dated snapshot per pull and keeps the latest in its table.

    A run reads only the pulls that have a new file, were staged with different ``parameters``, or
    are listed in ``restage``. ``record_key`` identifies the landed record that a row comes from.
    ``rejects`` takes the newly staged rows followed by the landed inputs, and returns the rows to
    quarantine. ``table_renames`` applies to the table but not to the snapshots. If the staged
    schema depends on the data, ``transform`` receives the table listing its columns as
    ``registry``. If ``drops_copies`` is set, it receives the deduplication function
    ``without_copies`` to use as its final shuffle. ``landed_pulls`` caches the pulls that a run has
    just found, so ``stored`` does not have to list them again.
    """

    record_key: tuple[str, ...] = ("page_id",)
    parameters: str = ""
    rejects: Callable[..., DataFrame] | None = None
    table_renames: Mapping[str, str] = field(default_factory=dict)
    registry: str | None = None
    drops_copies: bool = False
    landed_pulls: Collection[int] | None = None

    def stored(self, landing: str, warehouse: Warehouse) -> DataFrame:
        """Read the snapshots for pulls still in the landing directory, excluding older ones."""
        inverse_renames = {
            renamed: name for name, renamed in self.table_renames.items()
        }
        schema = (
            warehouse.table(self.table)
            .read()
            .withColumnsRenamed(inverse_renames)
            .schema
        )
        if (pulls := self.landed_pulls) is None:
            pulls = self._backlog(landing, warehouse).pulls
        return warehouse.snapshots(self.source).read(schema, pulls)

    def run(
        self,
        landing: str,
        warehouse: Warehouse,
        ledger: Ledger,
        restage: Collection[datetime] = (),
    ) -> StagingResult:
        """Run all steps. The table is committed last, so a failed step leaves it unchanged.

        Row counts for previously staged pulls come from their receipts, avoiding a snapshot scan.
        """
        backlog, pending = self._draft(landing, warehouse, ledger, restage)
        with ledger.step(self.name, "replace_table") as replace_step:
            _, receipts, commit = run_concurrently(
                warehouse.spark,
                lambda: self._quarantine(backlog.inputs, pending, warehouse, ledger),
                lambda: backlog.receipts(pending),
                lambda: self._prepare_table(backlog, pending, warehouse),
            )
            with ledger.step(self.name, "publish_snapshots") as publish_step:
                publish_step.row_count = backlog.snapshots.publish(pending, receipts)
            if commit:
                replace_step.row_count = commit()
            else:
                replace_step.row_count, replace_step.message = (
                    0,
                    "No newer pull; kept the old table",
                )
        vacuum_stale_copies(warehouse.table(self.table), ledger, self.name)
        receipts, pulls = backlog.stored | receipts, backlog.pulls
        row_count = sum(receipts[pull].row_count for pull in pulls)
        return StagingResult(
            row_count, lambda: backlog.snapshots.read(pending.schema, pulls), pulls
        )

    def snapshot(self, landing: str, warehouse: Warehouse, ledger: Ledger) -> None:
        """Publish snapshots as ``run`` does, without updating the staging table."""
        backlog, pending = self._draft(landing, warehouse, ledger)
        self._quarantine(backlog.inputs, pending, warehouse, ledger)
        with ledger.step(self.name, "publish_snapshots") as step:
            step.row_count = backlog.snapshots.publish(
                pending, backlog.receipts(pending)
            )

    def progress(self, pull: int | None, edition: int | None) -> dict:
        """Build the metadata that records which snapshot the staging table holds."""
        return {"pull": pull, "edition": edition, "parameters": self.parameters}

    def _draft(
        self,
        landing: str,
        warehouse: Warehouse,
        ledger: Ledger,
        restage: Collection[datetime] = (),
    ) -> tuple[Backlog, PendingSnapshots]:
        with ledger.step(self.name, "transform") as step:
            backlog = self._backlog(landing, warehouse, restage)
            options = (
                {"registry": warehouse.table(self.registry)} if self.registry else {}
            )
            if self.drops_copies:
                options["without_copies"] = backlog.without_copies
            staged = self.source.stamp(self.transform(*backlog.inputs, **options))
            pending = backlog.draft(
                staged, self.record_key, is_by_pull=self.drops_copies
            )
            step.row_count = pending.row_count
        return backlog, pending

    def _backlog(
        self, landing: str, warehouse: Warehouse, restage: Collection[datetime] = ()
    ) -> Backlog:
        snapshots = warehouse.snapshots(self.source)
        signature = f"{self.name}({self.parameters})"
        return find_backlog(
            landing, self.inputs, snapshots, signature, restage, self.pulled_before
        )

    def _quarantine(
        self,
        landed: list[DataFrame],
        pending: PendingSnapshots,
        warehouse: Warehouse,
        ledger: Ledger,
    ) -> None:
        if self.rejects:
            with ledger.step(self.name, "quarantine") as step:
                staged = warehouse.snapshots(self.source).read_draft(pending)
                step.row_count = warehouse.quarantine(
                    self.dataset, self.rejects(staged, *landed)
                )

    def _prepare_table(
        self, backlog: Backlog, pending: PendingSnapshots, warehouse: Warehouse
    ) -> Callable[[], int] | None:
        """Prepare to replace the table with the latest snapshot, pending or stored, if needed."""
        table = warehouse.table(self.table)
        snapshots = backlog.snapshots
        retained = {
            pull: receipt
            for pull, receipt in backlog.stored.items()
            if pull not in backlog.due
        }
        versions = {
            pull: receipt.edition
            for pull, receipt in retained.items()
            if receipt.row_count
        }
        versions |= dict.fromkeys(pending.pulls, backlog.edition)
        latest = max(versions, default=None)
        current = table.progress()
        target = self.progress(latest, versions.get(latest))
        is_up_to_date = target == current and not self.rebuild
        is_older = current.get("pull") is not None and (
            latest is None or latest < current["pull"]
        )
        if is_up_to_date or (is_older and current["parameters"] == self.parameters):
            return None
        if latest is None or latest in pending.pulls:
            df = snapshots.read_draft(pending, latest)
        else:
            df = snapshots.read_for_merge(pending.schema, [latest])
        if backlog.is_shared(latest):
            df = filter_by_pulls(df, collect_pull_times(df)[-1:])
        return table.prepare_replace(
            df.withColumnsRenamed(dict(self.table_renames)), target
        )
