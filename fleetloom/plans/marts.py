"""The steps of a mart job: join staged data, apply display labels and replace the table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.staging import SnapshotJob, StagingResult, StagingJob
from fleetloom.session import materialize
from fleetloom.sinks.ledger import Ledger
from fleetloom.sinks.retention import vacuum_stale_copies
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.landing import filter_by_pulls, collect_pull_times


@dataclass(frozen=True)
class Mart:
    """A job that builds a dashboard table.

    ``transform`` takes the staged DataFrames of ``inputs`` in order, plus the keyword ``as_of``.
    Columns are stored under their display ``labels`` and returned under their original names.
    """

    dataset: str
    inputs: tuple[StagingJob, ...]
    transform: Callable[..., DataFrame]
    labels: Mapping[str, str]

    @property
    def name(self) -> str:
        """The job's name in the ledger."""
        return f"mart_{self.dataset}"

    @property
    def table(self) -> str:
        """The qualified name of the output table."""
        return f"marts.{self.dataset}"

    def run(
        self,
        landing: str,
        warehouse: Warehouse,
        ledger: Ledger,
        as_of: date,
        newest_only: bool = False,
        progress: Mapping | None = None,
    ) -> StagingResult:
        """Rebuild the table from all landed pulls, or from only the latest pull of each input."""
        with ledger.step(self.name, "replace_table") as step:
            table = warehouse.table(self.table)
            input_dfs = [
                load_staged_rows(job, landing, warehouse, newest_only)
                for job in self.inputs
            ]
            mart_df = self.transform(*input_dfs, as_of=as_of)
            labelled_df = mart_df.toDF(
                *[self.labels.get(name, name) for name in mart_df.columns]
            )
            step.row_count = table.replace(labelled_df, progress)
        vacuum_stale_copies(table, ledger, self.name)
        return StagingResult(
            step.row_count, lambda: table.read().toDF(*mart_df.columns)
        )

    def run_alone(
        self,
        spark: SparkSession,
        landing: str,
        root: str | None,
        as_of: date,
        newest_only: bool,
    ) -> DataFrame:
        """Run the job standalone, outside a refresh, in the warehouse at ``root``."""
        warehouse = Warehouse(spark, root)
        with warehouse.run() as ledger:
            return self.run(landing, warehouse, ledger, as_of, newest_only).read()


def load_staged_rows(
    job: StagingJob, landing: str, warehouse: Warehouse, newest_only: bool = False
) -> DataFrame:
    """Load a job's output for a mart, staging it on the fly if its table does not exist."""
    if (table := warehouse.table(job.table)).exists():
        return table.read() if newest_only else job.stored(landing, warehouse)
    staged_df = job.source.stamp(job.rows(warehouse.spark, landing))
    if newest_only and isinstance(job, SnapshotJob):
        staged_df = materialize(staged_df)
        return filter_by_pulls(staged_df, collect_pull_times(staged_df)[-1:])
    return staged_df
