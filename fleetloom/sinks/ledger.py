"""The run ledger: one entry per completed or failed step, partitioned by the run clock's UTC date.

Each entry is written immediately to its own JSON file, so that it survives a failure. When a run
ends, its entries are compacted into one Parquet file in that date's folder.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from fleetloom.functions.times import to_utc
from fleetloom.location import Location

SUCCEEDED = 200
FAILED = 500

LEDGER_SCHEMA = """run_clock timestamp, job_name string, step string, status_code int,
    row_count bigint, message string, inputs string, recorded_at timestamp"""


@dataclass
class LedgerEntry:
    """The outcome of a step. The step sets its row count and, optionally, a message.

    ``inputs`` is a digest of the step's inputs, which later runs use to check if it is up to date.
    """

    job_name: str
    step: str
    status_code: int = SUCCEEDED
    row_count: int | None = None
    message: str = "Success"
    inputs: str | None = None


class Ledger:
    """The audit log of one run, identified by its ``clock`` timestamp."""

    def __init__(self, location: Location, clock: datetime):
        self.clock = to_utc(clock)
        self._location = location
        self._day = f"{self.clock:%Y%m%d}"
        self._run = f"{self._day}T{self.clock:%H%M%S%f}"
        self._loose = self._new_folder()

    @contextmanager
    def step(self, job_name: str, step: str) -> Iterator[LedgerEntry]:
        """Record the outcome of the enclosed block. Exceptions are recorded and re-raised."""
        entry = LedgerEntry(job_name, step)
        with self.failures(job_name, step):
            yield entry
        self._append(entry)

    @contextmanager
    def failures(self, job_name: str, step: str) -> Iterator[None]:
        """Record an entry only if the enclosed block raises."""
        try:
            yield
        except Exception as error:
            self._append(
                LedgerEntry(
                    job_name, step, FAILED, None, f"{type(error).__name__}: {error}"
                )
            )
            raise

    def read(self) -> DataFrame:
        """Return this run's entries so far, including those from earlier attempts."""
        attempt_folders = self._location.matches(
            f"{self._run}-*", f"{self._day}/{self._run}-*"
        )
        return _read_entry_folders(self._location, attempt_folders)

    def roll_up(self) -> None:
        """Compact this instance's entries into one Parquet file. No step may be in progress.

        JSON files left by a killed attempt are not compacted, but are still included in reads.
        """
        json_dir, self._loose = self._loose, self._new_folder()
        if json_dir.exists():
            target_dir = self._location / self._day / json_dir.name
            json_dir.spark.read.json(json_dir.path, LEDGER_SCHEMA).coalesce(
                1
            ).write.parquet(target_dir.path)
            json_dir.remove()

    def _new_folder(self) -> Location:
        return self._location / f"{self._run}-{uuid4().hex}"

    def _append(self, entry: LedgerEntry) -> None:
        timestamps = {
            "run_clock": self.clock.isoformat(),
            "recorded_at": datetime.now(UTC).isoformat(),
        }
        (self._loose / f"{uuid4().hex}.json").create_text(
            json.dumps(asdict(entry) | timestamps)
        )


def read_entries(
    location: Location, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Read the entries of runs in the inclusive date range, without opening other dates' files."""
    folders = [
        folder
        for folder in location.names("[0-9]*")
        if since <= _parse_folder_date(folder) <= until
    ]
    return _read_entry_folders(location, folders)


def _parse_folder_date(folder: str) -> date:
    return date.fromisoformat(folder.partition("T")[0])


def _read_entry_folders(location: Location, folders: list[str]) -> DataFrame:
    paths = [(location / folder).path for folder in folders]

    def read_format(file_type: str) -> DataFrame:
        options = {"recursiveFileLookup": True, "pathGlobFilter": f"*.{file_type}"}
        return location.spark.read.load(paths, file_type, LEDGER_SCHEMA, **options)

    # Deduplicate, since an interrupted compaction leaves the same entries in both formats.
    return read_format("parquet").union(read_format("json")).distinct()
