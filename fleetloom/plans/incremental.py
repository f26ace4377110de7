"""Incrementally merge landed pulls into a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    expr,
    flatten,
    sort_array,
)

from fleetloom.sinks.manifest import ManifestDiff, diff_manifest
from fleetloom.sinks.tables import Table
from fleetloom.sources.landing import filter_by_pulls, read_landed

_MIN_WATERMARK = -(2**62)


@dataclass(frozen=True)
class IncrementalRun:
    """A batch of ``pulls``, all their landed rows (``inputs``), and the ``progress`` to commit."""

    pulls: list[int]
    inputs: list[DataFrame]
    progress: dict
    arrivals: ManifestDiff

    @property
    def replaces_files(self) -> bool:
        """Whether an already consumed file of any of these pulls was rewritten or removed."""
        return not self.arrivals.bereft.isdisjoint(self.pulls)


def plan_pending_runs(
    landing: str,
    feeds: Sequence[str],
    table: Table,
    pulls_per_run: int | None = None,
    singly: int = 1,
) -> list[IncrementalRun]:
    """Plan runs for the pulls in files that ``table`` has not processed, oldest first.

    A new table always gets at least one run. By default, each of the latest ``singly`` pulls gets
    its own run, and all earlier pulls share one. Their files are recorded in a new version of the
    table's manifest. Each run's progress stores that version as ``edition``, and lists every
    incomplete version with its first unprocessed pull under ``unfinished``.
    """
    checkpoint = table.progress()
    committed_version, unfinished = checkpoint.get("edition", 0), checkpoint.get(
        "unfinished", []
    )

    def mark_consumed(manifest_df: DataFrame) -> DataFrame:
        predicates = [
            f"(edition != {version} OR pull < {pull}L)" for version, pull in unfinished
        ]
        is_consumed = " AND ".join([f"edition <= {committed_version}", *predicates])
        return manifest_df.withColumn("is_consumed", expr(is_consumed))

    manifest_location = (
        table.location.parent / "_manifests" / f"{table.location.name}.files"
    )
    diff = diff_manifest(manifest_location, landing, feeds, mark_consumed)
    pulls, next_version = (
        sorted(diff.unseen),
        max(diff.manifest.version(), committed_version) + 1,
    )
    if not pulls and table.exists():
        return []
    diff.record(pulls, next_version)
    unfinished += [
        [skipped_version, _MIN_WATERMARK]
        for skipped_version in range(committed_version + 1, next_version)
    ]

    runs = []
    watermark = checkpoint.get("newest")
    landed_dfs = diff.rows(pulls)
    for batch in _batch_pulls(pulls, pulls_per_run, singly) or [[]]:
        pulls = pulls[len(batch) :]
        watermark = max(
            batch if watermark is None else [watermark, *batch], default=None
        )
        remaining = unfinished + [[next_version, pull] for pull in pulls[:1]]
        progress = {
            "edition": next_version,
            "unfinished": remaining,
            "newest": watermark,
        }
        runs.append(
            IncrementalRun(
                batch, [filter_by_pulls(df, batch) for df in landed_dfs], progress, diff
            )
        )
    return runs


def merge_new_pulls(
    landing: str,
    feed: str,
    table: Table,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    pulls_per_run: int | None = None,
    in_order: bool = False,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the pulls from unprocessed files into ``table`` and return its rows.

    ``summarize`` transforms landed rows to the table's schema, and ``combine`` reduces existing and
    incoming rows with the same key. ``finish`` is applied just before each write. The processed
    files and pending pulls are committed together with the data, so an interrupted job resumes
    after its last completed run.

    ``combine`` must be idempotent and handle out-of-order pulls. If it only supports appending
    later pulls, set ``in_order``: a late or repeated pull then triggers a full rebuild from
    ``feed``.
    """
    watermark = table.progress().get("newest")
    runs = plan_pending_runs(landing, [feed], table, pulls_per_run)
    if in_order and runs and watermark is not None and runs[0].pulls[0] <= watermark:
        if runs[0].arrivals.expired:
            raise ValueError(
                "Rows of an earlier pull need a rebuild, but merged pulls have expired"
            )
        landed_df = read_landed(table.location.spark, landing, feed)
        table.replace(finish(summarize(landed_df)), runs[-1].progress)
        return table.read()
    for run in runs:
        incoming_df = summarize(*run.inputs)
        if table.exists():
            table.merge(incoming_df, keys, lambda df: finish(combine(df)), run.progress)
        else:
            table.replace(finish(incoming_df), run.progress)
    return table.read()


def collect_distinct_pulls(pulled_at: Column) -> Column:
    """Aggregate the distinct pulls that delivered a record into a sorted array.

    Unlike counts, these arrays can be merged idempotently. Each has at most one entry per
    scheduled run, regardless of how many duplicates the record has.
    """
    return sort_array(collect_set(pulled_at))


def union_pull_lists(pulls_col: str) -> Column:
    """Aggregate a record's existing and incoming pull lists into their sorted, distinct union."""
    return sort_array(array_distinct(flatten(collect_list(pulls_col))))


def _batch_pulls(
    pulls: list[int], batch_size: int | None, singly: int
) -> list[list[int]]:
    if batch_size:
        return [
            pulls[start : start + batch_size]
            for start in range(0, len(pulls), batch_size)
        ]
    return [
        batch
        for batch in (pulls[:-singly], *([pull] for pull in pulls[-singly:]))
        if batch
    ]
