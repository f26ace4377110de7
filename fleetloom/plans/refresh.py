"""The scheduled refresh of the whole warehouse."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetloom.functions.times import DEFAULT_CLOCK, epoch_second
from fleetloom.marts.devices import DEVICE_MART
from fleetloom.marts.patch_events import PATCH_EVENT_MART
from fleetloom.operators.dedupe import latest_per_key
from fleetloom.plans.marts import Mart
from fleetloom.plans.staging import SnapshotJob, StagingResult, StagingJob
from fleetloom.session import run_concurrently
from fleetloom.sinks.ledger import SUCCEEDED, Ledger
from fleetloom.sinks.publish import publish_to_catalog
from fleetloom.sinks.retention import describe_storage_usage, list_stale_copies
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.arrivals import compute_listing_digest
from fleetloom.staging.catalog import STAGING_JOBS

MARTS = (DEVICE_MART, PATCH_EVENT_MART)

_JOB_LEVEL_STEP = "job"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Options for ``refresh_warehouse``. ``prefix`` is prepended to published table names."""

    clock: datetime = DEFAULT_CLOCK
    only: str | None = None
    restage: Collection[datetime] = ()
    newest_only: bool = False
    publish: bool = False
    pulled_before: datetime | None = None
    rebuild: bool = False
    prefix: str = ""

    def run(self, landing: str, warehouse: Warehouse) -> DataFrame:
        """Run the pending jobs and return the latest ledger row for each job."""
        fingerprints: dict[str, str] = {}
        results: dict[str, StagingResult] = {}
        with warehouse.run(self.clock) as ledger:
            succeeded_df = _get_latest_attempts(ledger).filter(
                col("status_code") == SUCCEEDED
            )
            previous_fingerprints = (
                {}
                if self.rebuild
                else dict(succeeded_df.select("job_name", "inputs").collect())
            )

            def attempt_job(job: StagingJob | Mart) -> None:
                try:
                    with ledger.failures(job.name, _JOB_LEVEL_STEP):
                        inputs_digest = self._inputs_digest(
                            job, landing, warehouse, fingerprints
                        )
                        if is_up_to_date := _job_fingerprint(
                            job, warehouse, inputs_digest
                        ) == previous_fingerprints.get(job.name):
                            self._publish(job, warehouse)
                    if not is_up_to_date:
                        results[job.name] = self._run_job(
                            job, landing, warehouse, ledger, inputs_digest
                        )
                    fingerprints[job.name] = _job_fingerprint(
                        job, warehouse, inputs_digest
                    )
                except Exception:
                    logger.exception("%s failed", job.name)

            for jobs in _select_jobs(self.only):
                tasks = [
                    partial(attempt_job, self._set_up(job, results)) for job in jobs
                ]
                run_concurrently(warehouse.spark, *tasks)
        is_mart = col("job_name").isin([mart.name for mart in MARTS])
        layer = when(is_mart, "mart").otherwise("staging").alias("layer")
        output_cols = ["job_name", layer, "status_code", "row_count", "message"]
        return _get_latest_attempts(ledger).select(*output_cols)

    def _set_up(
        self, job: StagingJob | Mart, results: dict[str, StagingResult]
    ) -> StagingJob | Mart:
        if isinstance(job, Mart):
            return replace(
                job,
                inputs=tuple(
                    self._set_up(upstream, results) for upstream in job.inputs
                ),
            )
        if isinstance(job, SnapshotJob) and job.name in results:
            job = replace(job, landed_pulls=results[job.name].pulls)
        return replace(job, pulled_before=self.pulled_before, rebuild=self.rebuild)

    def _inputs_digest(
        self,
        job: StagingJob | Mart,
        landing: str,
        warehouse: Warehouse,
        fingerprints: dict[str, str],
    ) -> str:
        if isinstance(job, StagingJob):
            listing_digest = compute_listing_digest(
                warehouse.spark, landing, job.inputs
            )
            parts = [
                listing_digest,
                sorted(map(epoch_second, self.restage)),
                self.pulled_before,
            ]
        elif missing_inputs := [
            upstream.name
            for upstream in job.inputs
            if upstream.name not in fingerprints
        ]:
            raise RuntimeError(
                f"Not started, because {', '.join(missing_inputs)} did not succeed"
            )
        else:
            parts = [
                self.newest_only,
                *(fingerprints[upstream.name] for upstream in job.inputs),
            ]
        return sha256(repr(parts).encode()).hexdigest()

    def _run_job(
        self,
        job: StagingJob | Mart,
        landing: str,
        warehouse: Warehouse,
        ledger: Ledger,
        inputs_digest: str,
    ) -> StagingResult:
        with ledger.step(job.name, _JOB_LEVEL_STEP) as entry:
            if isinstance(job, StagingJob):
                result = job.run(landing, warehouse, ledger, self.restage)
            else:
                result = job.run(
                    landing, warehouse, ledger, ledger.clock.date(), self.newest_only
                )
            entry.row_count = result.row_count
            self._publish(job, warehouse)
            entry.inputs = _job_fingerprint(job, warehouse, inputs_digest)
            if stale_copies := list_stale_copies(warehouse.table(job.table)):
                entry.message = describe_storage_usage(stale_copies)
        return result

    def _publish(self, job: StagingJob | Mart, warehouse: Warehouse) -> None:
        if self.publish:
            publish_to_catalog(warehouse, job.table, self.prefix + job.table)


def refresh_warehouse(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    only: str | None = None,
    restage: Collection[datetime] = (),
    newest_only: bool = False,
    publish: bool = False,
    pulled_before: datetime | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Run all staging jobs concurrently, then the marts, and return one ledger row per job.

    ``clock`` identifies the run and sets the marts' as-of date. Rerunning with the same clock
    resumes the run: completed jobs are skipped unless their input files, table or options have
    changed. A failed job gets status 500, keeps its existing table and blocks its downstream marts,
    while all other jobs continue. ``only`` runs a single job and its dependencies. ``restage``
    lists pulls to reprocess, for example after a rule change. ``pulled_before`` defers later pulls
    to another run, and ``rebuild`` replaces every table even if it is up to date.

    The marts cover every pull in the landing folder and list each device once per pull. If the
    folder retains old device pulls, pass ``newest_only`` to use only each feed's latest pull. With
    ``publish``, every staging table and mart is registered under a stable name in the Spark
    catalog. A job's message reports the file count and size of any stale copies of its table.
    """
    options = RefreshOptions(
        clock, only, restage, newest_only, publish, pulled_before, rebuild
    )
    return options.run(landing, Warehouse(spark, warehouse))


def _job_fingerprint(
    job: StagingJob | Mart, warehouse: Warehouse, inputs_digest: str
) -> str:
    """Hash the job's inputs and current write folders, so a lost or restored table forces a rerun."""
    table = warehouse.table(job.table)
    folder_names = (
        [folder.rpartition("/")[2] for folder in table.folders()]
        if table.exists()
        else []
    )
    return sha256(repr([inputs_digest, folder_names]).encode()).hexdigest()


def _select_jobs(only: str | None) -> tuple[Collection[StagingJob], Collection[Mart]]:
    if only is None:
        return STAGING_JOBS, MARTS
    jobs_by_name = {job.name: job for job in (*STAGING_JOBS, *MARTS)}
    if only not in jobs_by_name:
        raise ValueError(
            f"No job {only!r} in the refresh; choose from {', '.join(jobs_by_name)}"
        )
    job = jobs_by_name[only]
    return (job.inputs, [job]) if isinstance(job, Mart) else ([job], [])


def _get_latest_attempts(ledger: Ledger) -> DataFrame:
    return latest_per_key(
        ledger.read().filter(col("step") == _JOB_LEVEL_STEP),
        ["job_name"],
        ["recorded_at"],
    )
