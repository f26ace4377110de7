"""Retention of the stale copies left behind when a write supersedes table data.

A job deletes only the stale copies that it wrote itself during the same call. Every other stale
copy gets a persistent marker with its size and the time it was first detected, so each run can
report what remains and storage administrators can identify long-unused data.
The marker is an empty file inside the copy, with these values in its name, and is deleted with it.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from fleetloom.functions.times import epoch_second
from fleetloom.location import Location
from fleetloom.sinks.ledger import Ledger
from fleetloom.sinks.tables import Table

STALE_COPY_SCHEMA = "folder string, superseded_at timestamp, files long, bytes long"

_SUPERSEDED_PREFIX = "_superseded_"


class StaleCopy(NamedTuple):
    """A folder that is not referenced by the current table version."""

    folder: str
    superseded_at: datetime
    files: int
    bytes: int


def list_stale_copies(table: Table) -> list[StaleCopy]:
    """List stale copies oldest first, caching sizes in markers. Do not call while a job is writing."""
    marker_paths = table.location.matches(
        f"write-*/{_SUPERSEDED_PREFIX}*", f"write-*/*=*/{_SUPERSEDED_PREFIX}*"
    )
    markers = dict(
        f"{table.location.path}/{path}".rsplit(f"/{_SUPERSEDED_PREFIX}", 1)
        for path in marker_paths
    )
    copies = []
    for path in table.superseded():
        if path not in markers:
            folder = Location(table.location.spark, path)
            markers[path] = "_".join(
                map(str, (epoch_second(datetime.now(UTC)), *folder.size()))
            )
            (folder / f"{_SUPERSEDED_PREFIX}{markers[path]}").write_new(b"")
        timestamp, num_files, size = map(int, markers[path].split("_"))
        copies.append(
            StaleCopy(path, datetime.fromtimestamp(timestamp, UTC), num_files, size)
        )
    return sorted(copies, key=lambda copy: copy.superseded_at)


def vacuum_stale_copies(table: Table, ledger: Ledger, job_name: str) -> list[StaleCopy]:
    """Delete the running job's own stale copies, then log the rest to the ledger and return them."""
    if not table.superseded():
        return []
    with ledger.step(job_name, "free_old_copies") as step:
        table.free_superseded()
        if remaining := list_stale_copies(table):
            step.message = describe_storage_usage(remaining)
    return remaining


def describe_storage_usage(copies: Sequence[StaleCopy]) -> str:
    """Return a one-line summary of the storage used by ``copies``."""
    num_files = sum(copy.files for copy in copies)
    size = sum(copy.bytes for copy in copies)
    return f"Old copies of earlier runs remain: {len(copies)} folders, {num_files} files, {size} bytes"
