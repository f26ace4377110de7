"""Dated snapshots: one folder per pull, at
``product/subject/origin/YYYY/MM/DD/origin_YYYY_MM_DD_hhmmss_product_subject.<file type>``.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    unix_seconds,
)
from pyspark.sql.types import StructType

from fleetloom.functions.times import format_utc_timestamp
from fleetloom.location import Location
from fleetloom.session import run_concurrently
from fleetloom.sinks.footers import count_rows_by_partition
from fleetloom.sinks.tables import write_counted

LINEAGE_COLUMNS = [
    "source_product",
    "source_subject",
    "source_origin",
    "utc_extraction_datetime",
]

# Prefix of empty marker files whose names encode a pull and its receipt, so one listing reads all.
_RECEIPT_PREFIX = "_receipt_"

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Read and write options for each file type that let every value round-trip unchanged.
FILE_TYPES = {
    "parquet": {},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
}


@dataclass(frozen=True)
class Source:
    """A dataset's source: the vendor product, the subject and the extraction method."""

    product: str
    subject: str
    origin: str = "api"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the lineage columns, using each row's ``pulled_at`` as its extraction time."""
        values = [
            *map(lit, (self.product, self.subject, self.origin)),
            format_utc_timestamp("pulled_at"),
        ]
        return df.withColumns(dict(zip(LINEAGE_COLUMNS, values)))


class SnapshotReceipt(NamedTuple):
    """The provenance and row count of a staged pull.

    ``recipe`` is a digest of the job and its parameters. ``edition`` identifies the manifest rows
    that list the pull's input files.
    """

    recipe: str
    edition: int
    row_count: int


@dataclass(frozen=True)
class PendingSnapshots:
    """Snapshots of ``pulls`` that have been written but not yet published."""

    location: Location
    schema: StructType
    pulls: Collection[int]
    row_count: int

    def folder(self, pull: int) -> Location:
        """Return the temporary partition folder for ``pull``."""
        return self.location / f"pull={pull}"


class SnapshotStore:
    """The snapshots of one source in one file type. Pulls are identified by their epoch second.

    A single Spark job writes any number of pulls to a temporary directory. Each is then moved to
    its dated path, so readers never see a partial snapshot.
    """

    def __init__(self, root: Location, source: Source, file_type: str = "parquet"):
        if file_type not in FILE_TYPES:
            raise ValueError(
                f"Unknown file type {file_type!r}; use one of {', '.join(FILE_TYPES)}"
            )
        self._root = root
        self._file_type = file_type
        self._folder = f"{source.product}/{source.subject}/{source.origin}"
        self._name_start = f"{source.origin}_"
        self._name_end = f"_{source.product}_{source.subject}.{file_type}"
        self.manifest = root / "_manifests" / f"{self._folder}.{file_type}"
        self._empty_pulls = self.manifest / "empty_pulls"

    def path(self, pull: int) -> str:
        """Return the snapshot path for ``pull``, relative to the root."""
        pulled_at = datetime.fromtimestamp(pull, UTC)
        name = f"{self._name_start}{pulled_at:%Y_%m_%d_%H%M%S}{self._name_end}"
        return f"{self._folder}/{pulled_at:%Y/%m/%d}/{name}"

    def path_of_row(self) -> Column:
        """Return each row's root-relative snapshot path. Use directly on the result of ``read``."""
        folder = regexp_replace("_metadata.file_path", "/[^/]+$", "")
        return substring_index(folder, "/", -len(self.path(0).split("/")))

    def pulls(self) -> list[int]:
        """List the pulls that have a snapshot."""
        return sorted(self._receipts_of_snapshots())

    def receipts(self) -> dict[int, SnapshotReceipt]:
        """Return the receipt for each staged pull. Empty pulls have a receipt but no snapshot."""
        return (
            _parse_latest_receipts(self._empty_pulls.names(f"{_RECEIPT_PREFIX}*"))
            | self._receipts_of_snapshots()
        )

    def read(
        self, schema: StructType, pulls: Collection[int] | None = None
    ) -> DataFrame:
        """Read all snapshots, or only those for ``pulls`` if given."""
        selected_pulls = (
            self.pulls() if pulls is None else sorted(set(self.pulls()) & set(pulls))
        )
        return self._load(
            [self._root / self.path(pull) for pull in selected_pulls], schema
        )

    def read_for_merge(self, schema: StructType, pulls: Collection[int]) -> DataFrame:
        """Like ``read``, but merge Parquet file schemas to include any additional columns."""
        if self._file_type != "parquet":
            return self.read(schema, pulls)
        paths = [(self._root / self.path(pull)).path for pull in pulls]
        return self._root.spark.read.parquet(*paths, mergeSchema=True)

    def read_draft(
        self, pending: PendingSnapshots, pull: int | None = None
    ) -> DataFrame:
        """Read all pending snapshots, or only the one for ``pull`` if given."""
        return self._load(
            [pending.location if pull is None else pending.folder(pull)], pending.schema
        )

    def draft(
        self, df: DataFrame, pulls: Collection[int], is_by_pull: bool = False
    ) -> PendingSnapshots:
        """Write ``df``, the rows of ``pulls``, to a temporary directory partitioned by pull.

        Set ``is_by_pull`` to skip the shuffle when the rows are already clustered by pull.
        """
        temp_dir = self._root / "_drafts" / uuid4().hex
        output_df = df.withColumn("pull", unix_seconds("pulled_at"))
        if len(pulls) > 1 and not is_by_pull:
            output_df = output_df.hint("rebalance", "pull")
        options = FILE_TYPES[self._file_type]
        row_count = write_counted(
            output_df, temp_dir, ["pull"], self._file_type, options
        )
        written_pulls = [
            int(name.removeprefix("pull=")) for name in temp_dir.names("pull=*")
        ]
        return PendingSnapshots(temp_dir, df.schema, written_pulls, row_count)

    def row_counts(self, pending: PendingSnapshots) -> dict[int, int]:
        """Return the row count for each pending pull."""
        if len(pending.pulls) < 2:
            return dict.fromkeys(pending.pulls, pending.row_count)
        if self._file_type == "parquet":
            return count_rows_by_partition(
                self._root.spark, pending.location.path, "pull"
            )
        counts_df = (
            self.read_draft(pending)
            .groupBy(col("_metadata.file_path").alias("file"))
            .count()
        )
        pull = regexp_extract("file", r"/pull=(-?\d+)/[^/]+$", 1).cast("long")
        return dict(counts_df.groupBy(pull).sum("count").collect())

    def publish(
        self, pending: PendingSnapshots, receipts: Mapping[int, SnapshotReceipt]
    ) -> int:
        """Move pending snapshots to their final paths, archiving replaced ones under _superseded."""

        def publish_pull(pull: int) -> None:
            source_dir = pending.folder(pull)
            target_dir = self._root / self.path(pull)
            receipt_name = _RECEIPT_PREFIX + "_".join(map(str, (pull, *receipts[pull])))
            if pull in pending.pulls:
                (source_dir / receipt_name).write_new(b"")
            if target_dir.exists():
                target_dir.move_to(
                    self._root / "_superseded" / uuid4().hex / self.path(pull)
                )
            if pull in pending.pulls:
                source_dir.move_to(target_dir)
            else:
                (self._empty_pulls / receipt_name).write_new(b"")

        run_concurrently(
            self._root.spark,
            *[partial(publish_pull, pull) for pull in {*pending.pulls, *receipts}],
        )
        pending.location.remove()
        return pending.row_count

    def _receipts_of_snapshots(self) -> dict[int, SnapshotReceipt]:
        return _parse_latest_receipts(
            (self._root / self._folder).names(
                f"*/*/*/*{self._name_end}/{_RECEIPT_PREFIX}*"
            )
        )

    def _load(self, folders: list[Location], schema: StructType) -> DataFrame:
        paths = [folder.path for folder in folders]
        options = FILE_TYPES[self._file_type]
        reader = self._root.spark.read.options(recursiveFileLookup=True, **options)
        return reader.load(paths, self._file_type, schema)


def _parse_latest_receipts(names: Collection[str]) -> dict[int, SnapshotReceipt]:
    """Parse receipt file names and return the latest receipt for each pull."""
    parts = (name.removeprefix(_RECEIPT_PREFIX).split("_") for name in names)
    receipts = [
        (int(pull), SnapshotReceipt(job_digest, *map(int, rest)))
        for pull, job_digest, *rest in parts
    ]
    return dict(sorted(receipts, key=lambda item: item[1].edition))
