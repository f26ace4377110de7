"""The manifest of landed files a job has consumed, used to detect new and changed files.

The manifest is a Parquet table with one row per file and pull, which each run joins with the
landing folder's listing. Only the pulls and a bounded number of file names are collected, so
neither driver load nor query plan size grows with the number of files already consumed.

A run appends its rows under a new version number (``edition``) before committing its output. They
count as consumed only once that output references the edition, so a crash in between loses no data.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fleetloom.location import Location
from fleetloom.session import materialize, materialize_with_totals
from fleetloom.sinks.compaction import compact_appends
from fleetloom.sinks.tables import Table
from fleetloom.sources.arrivals import list_files, list_pulls_by_file, read_files
from fleetloom.sources.landing import filter_by_pulls, read_landed

# Per file and pull, ``stamp`` is the current file fingerprint and ``consumed`` the last consumed one.
_IS_UNSEEN = "stamp IS NOT NULL AND NOT stamp <=> consumed"
_IS_EXPIRED = "consumed IS NOT NULL AND is_gone"


@dataclass(frozen=True)
class ManifestDiff:
    """The diff between the landed files of ``feeds`` and a manifest. Pulls are epoch microseconds.

    ``landed`` pulls have a file in any feed, and ``leading`` pulls have one in the first feed.
    ``unseen`` pulls have a new or modified file, and ``known`` pulls a previously consumed one.
    ``bereft`` pulls had a consumed file modified or deleted, and ``expired`` pulls had one deleted.
    """

    manifest: Table
    landing: str
    feeds: Sequence[str]
    whole: list[DataFrame] | None
    files: DataFrame
    landed: set[int]
    leading: set[int]
    unseen: set[int]
    known: set[int]
    bereft: set[int]
    expired: set[int]

    def rows(self, pulls: Collection[int]) -> list[DataFrame]:
        """Return each feed's rows for ``pulls``, reading only the files that contain them."""
        if self.whole:
            includes_all_pulls = self.landed <= set(pulls)
            return (
                self.whole
                if includes_all_pulls
                else [filter_by_pulls(df, pulls) for df in self.whole]
            )
        files_df = self.files.filter(f"stamp IS NOT NULL AND {_pull_filter_sql(pulls)}")
        return [
            filter_by_pulls(df, pulls)
            for df in read_files(self.landing, self.feeds, files_df)
        ]

    def unseen_files(self) -> DataFrame:
        """Return the ``path`` and ``pull`` of files whose current version has not been consumed."""
        return self.files.filter(_IS_UNSEEN).select("path", "pull")

    def record(self, pulls: Collection[int], edition: int) -> None:
        """Record all files of ``pulls`` under ``edition``, and other new files with a null edition."""
        in_edition = (
            f"{_pull_filter_sql(pulls)} AND (stamp IS NOT NULL OR {_IS_EXPIRED})"
        )
        entries_df = self.files.filter(f"is_new OR {in_edition}").selectExpr(
            "feed",
            "path",
            "coalesce(stamp, consumed) AS stamp",
            "pull",
            f"IF({in_edition}, {edition}L, NULL) AS edition",
        )
        self.manifest.append(entries_df)
        compact_appends(self.manifest)


def diff_manifest(
    manifest: Location,
    landing_dir: str,
    feeds: Sequence[str],
    mark_consumed: Callable[[DataFrame], DataFrame],
) -> ManifestDiff:
    """Compare the landed files of ``feeds`` with the manifest at the given location.

    ``mark_consumed`` adds an ``is_consumed`` column to the manifest based on each row's ``pull``
    and ``edition``. Files already recorded with their current fingerprint are not opened.
    """
    table, feed_dfs = Table(manifest, None, []), None
    if table.exists():
        files_df = _compare_with_landing(
            mark_consumed(table.read()), landing_dir, feeds
        )
    else:
        feed_dfs = [read_landed(manifest.spark, landing_dir, feed) for feed in feeds]
        files_df = list_pulls_by_file(feeds, feed_dfs).selectExpr(
            "*", "bigint(NULL) AS consumed", "false AS is_gone", "true AS is_new"
        )
    conditions = {
        "landed": "stamp IS NOT NULL",
        "leading": f"stamp IS NOT NULL AND feed = '{feeds[0]}'",
        "unseen": _IS_UNSEEN,
        "known": "consumed IS NOT NULL",
        "bereft": "consumed IS NOT NULL AND NOT stamp <=> consumed",
        "expired": _IS_EXPIRED,
    }
    files_df, totals = materialize_with_totals(
        files_df,
        **{
            name: f"collect_set(IF({condition}, pull, NULL))"
            for name, condition in conditions.items()
        },
    )
    pulls_by_status = {name: set(totals[name]) for name in conditions}
    return ManifestDiff(
        table, landing_dir, feeds, feed_dfs, files_df, **pulls_by_status
    )


def _compare_with_landing(
    manifest_df: DataFrame, landing_dir: str, feeds: Sequence[str]
) -> DataFrame:
    listing_df = materialize(list_files(manifest_df.sparkSession, landing_dir, feeds))
    new_files_df = listing_df.join(manifest_df, ["path", "stamp"], "left_anti")
    file_pulls_df = list_pulls_by_file(
        feeds, read_files(landing_dir, feeds, new_files_df)
    ).select("path", "pull")
    # The left join keeps empty files with a null pull, so that they are not reopened either.
    new_entries_df = new_files_df.join(file_pulls_df, "path", "left").withColumn(
        "is_new", lit(True)
    )
    return (
        manifest_df.unionByName(new_entries_df, allowMissingColumns=True)
        .join(
            listing_df.selectExpr("path", "stamp AS listed", "modified AS listed_at"),
            "path",
            "left",
        )
        .groupBy("feed", "path", "pull")
        .agg(
            expr("max(IF(stamp = listed, stamp, NULL)) AS stamp"),
            expr("max_by(stamp, IF(is_consumed, edition, NULL)) AS consumed"),
            expr("max(listed_at) AS modified"),
            expr("bool_and(listed IS NULL) AS is_gone"),
            expr("bool_or(is_new IS TRUE) AS is_new"),
        )
    )


def _pull_filter_sql(pulls: Collection[int]) -> str:
    return (
        f"pull IN ({', '.join(f'{pull}L' for pull in sorted(pulls))})"
        if pulls
        else "false"
    )
