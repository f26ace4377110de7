"""Find the landed pulls that still need a snapshot."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_seconds

from fleetloom.functions.times import SECOND, epoch_second, to_micros
from fleetloom.operators.by_pull import deduplicate_by_pull
from fleetloom.operators.dedupe import drop_copies
from fleetloom.operators.joins import skew_join
from fleetloom.session import run_concurrently
from fleetloom.sinks.manifest import ManifestDiff, diff_manifest
from fleetloom.sinks.snapshots import PendingSnapshots, SnapshotReceipt, SnapshotStore


@dataclass(frozen=True)
class Backlog:
    """The snapshot state of a job's landed pulls.

    ``pulls`` lists all landed pulls, ``stored`` holds the receipts of existing snapshots, and
    ``due`` holds the pending pulls, whose rows are in ``inputs``. Pulls and their snapshots are
    identified by epoch second. ``partly_expired`` lists the pending pulls whose existing snapshot
    may contain rows from a file that has since been removed from the landing folder.
    """

    snapshots: SnapshotStore
    arrivals: ManifestDiff
    recipe: str
    edition: int
    pulls: list[int]
    stored: dict[int, SnapshotReceipt]
    due: set[int]
    partly_expired: list[int]
    inputs: list[DataFrame]

    def without_copies(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate the pending pulls like ``drop_copies``, also clustering the rows by pull."""
        return (
            deduplicate_by_pull(df, keys)
            if len(self.due) > 1
            else drop_copies(df, keys)
        )

    def draft(
        self, df: DataFrame, record_key: Sequence[str], is_by_pull: bool = False
    ) -> PendingSnapshots:
        """Write draft snapshots of the pending pulls, retaining stored rows from expired files.

        ``record_key`` identifies a row's source record within a pull. Set ``is_by_pull`` if ``df``
        still has the partitioning that ``without_copies`` produced.
        """
        if self.partly_expired:
            join_keys = ["pulled_at", *record_key]
            restaged_keys_df = df.select(*join_keys)
            if any(
                self.stored[pull].recipe != self.recipe for pull in self.partly_expired
            ):
                # Records filtered out by the new recipe must not be restored from the old snapshot.
                restaged_keys_df = self.inputs[0].select(*join_keys)
            existing_df = self.snapshots.read_for_merge(df.schema, self.partly_expired)
            retained_df = skew_join(
                existing_df,
                restaged_keys_df.distinct(),
                join_keys,
                "left_anti",
                match_nulls=True,
            )
            df = df.unionByName(retained_df, allowMissingColumns=True)
            is_by_pull = False
        write_draft = partial(self.snapshots.draft, df, self.due, is_by_pull)
        return run_concurrently(df.sparkSession, write_draft, self._record_files)[0]

    def receipts(self, draft: PendingSnapshots) -> dict[int, SnapshotReceipt]:
        """Build the receipts for publishing ``draft``: one per pending pull, even if empty."""
        row_counts = self.snapshots.row_counts(draft)
        return {
            pull: SnapshotReceipt(self.recipe, self.edition, row_counts.get(pull, 0))
            for pull in self.due
        }

    def publish(
        self, df: DataFrame, record_key: Sequence[str], is_by_pull: bool = False
    ) -> None:
        """Write draft snapshots of the pending pulls and publish them."""
        draft = self.draft(df, record_key, is_by_pull)
        self.snapshots.publish(draft, self.receipts(draft))

    def is_shared(self, second: int | None) -> bool:
        """Return whether multiple pulls fall within this second and therefore share a snapshot."""
        return (
            len(
                _filter_pulls_by_seconds(
                    self.arrivals.leading | self.arrivals.known, [second]
                )
            )
            > 1
        )

    def _record_files(self) -> None:
        if self.due:
            self.arrivals.record(
                _filter_pulls_by_seconds(self.arrivals.leading, self.due), self.edition
            )


def find_backlog(
    landing: str,
    feeds: Sequence[str],
    snapshots: SnapshotStore,
    recipe: str,
    restage: Collection[datetime] = (),
    pulled_before: datetime | None = None,
) -> Backlog:
    """A pull of the first feed is due if any feed has a file of it that is not staged yet.

    So is one that is in ``restage``, or whose snapshot was made by another ``recipe``: another job,
    or other parameters. A pull that has only lost files is not, as that is the landing folder
    expiring. Pulls from the second of ``pulled_before`` on count as not landed yet.
    """
    receipts, recipe = snapshots.receipts(), sha256(recipe.encode()).hexdigest()[:16]

    def mark_consumed(manifest_df: DataFrame) -> DataFrame:
        versions_df = manifest_df.sparkSession.createDataFrame(
            [(pull, receipt.edition, True) for pull, receipt in receipts.items()],
            "second long, edition long, is_consumed boolean",
        )
        pull_second = unix_seconds(timestamp_micros("pull"))
        return manifest_df.withColumn("second", pull_second).join(
            versions_df, ["second", "edition"], "left"
        )

    diff = diff_manifest(snapshots.manifest, landing, feeds, mark_consumed)
    pulls = _to_epoch_seconds(diff.leading)
    if pulled_before:
        pulls = {pull for pull in pulls if pull < epoch_second(pulled_before)}
    outdated = {pull for pull, receipt in receipts.items() if receipt.recipe != recipe}
    unprocessed = _to_epoch_seconds(diff.unseen & diff.leading)
    pending = pulls & (unprocessed | outdated | set(map(epoch_second, restage)))
    intact = _to_epoch_seconds(diff.known) - _to_epoch_seconds(diff.expired)
    partly_expired = sorted(
        pull
        for pull in pending - intact
        if pull in receipts and receipts[pull].row_count
    )
    next_version = 1 + max(
        [diff.manifest.version(), *(receipt.edition for receipt in receipts.values())]
    )
    input_dfs = diff.rows(_filter_pulls_by_seconds(diff.leading, pending))
    return Backlog(
        snapshots,
        diff,
        recipe,
        next_version,
        sorted(pulls),
        receipts,
        pending,
        partly_expired,
        input_dfs,
    )


def _to_epoch_seconds(pulls: Iterable[int]) -> set[int]:
    return {pull // to_micros(SECOND) for pull in pulls}


def _filter_pulls_by_seconds(
    pulls: Iterable[int], seconds: Collection[int]
) -> list[int]:
    return sorted(pull for pull in pulls if pull // to_micros(SECOND) in seconds)
