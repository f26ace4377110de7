"""Helpers for injecting faults into a job and detecting whether it wrote any output."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import SparkSession


class Stopped(BaseException):
    """Simulates the process being killed, so jobs must not catch it."""


@contextmanager
def failing(
    owner: type,
    method: str,
    when: Callable[..., bool],
    error: type[BaseException] = Stopped,
) -> Iterator[None]:
    """Patch ``method`` to raise instead of running if its positional arguments satisfy ``when``."""
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise error("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def files_below(folder: str) -> dict[str, int]:
    """Map the relative path of every file under ``folder`` to its modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def rows_below(folder: str) -> int:
    """Count the rows in all data files under ``folder``, including superseded ones."""
    files = (
        path for path in Path(folder).rglob("part-*") if "_filters" not in path.parts
    )
    return sum(pq.read_metadata(path).num_rows for path in files)


def corrupt_files(*paths: Path | str) -> None:
    """Zero out files, or the data files in directories, preserving their size and timestamps."""
    for path in map(Path, paths):
        for file in list(path.glob("part-*")) if path.is_dir() else [path]:
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
