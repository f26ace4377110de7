"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fleetloom.catalog import JOBS
from fleetloom.session import build_session
from fleetloom.sinks.compaction import TARGET_FILE_MB, compact
from fleetloom.sinks.ledger import FAILED
from fleetloom.sinks.publish import (
    open_warehouse,
    publish_to_catalog,
    publish_to_database,
)
from fleetloom.sinks.retention import STALE_COPY_SCHEMA, list_stale_copies
from fleetloom.sinks.warehouse import Warehouse
from fleetloom.sources.files import land_pull_files
from fleetloom.staging.catalog import SNAPSHOT_JOBS
from fleetloom.streaming.runner import Pace

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

_FOLDER_HELP = {
    "landing": "the folder of landed tables",
    "warehouse": "the folder of stored tables; a job without one writes to a new scratch folder",
}


def show_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read a stored table, such as 'marts.devices'."""
    return Warehouse(spark, warehouse).table(table).read()


def show_ledger(
    spark: SparkSession, warehouse: str, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Read the run ledger for an inclusive date range, newest entries first."""
    entries_df = Warehouse(spark, warehouse).ledger_entries(since, until)
    return entries_df.orderBy("recorded_at", ascending=False)


def show_snapshots(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each staged pull with its row count, without scanning snapshot data."""
    store = Warehouse(spark, warehouse)
    rows = [
        (job.name, datetime.fromtimestamp(pull_epoch, UTC), receipt.row_count)
        for job in SNAPSHOT_JOBS
        for pull_epoch, receipt in sorted(
            store.snapshots(job.source).receipts().items()
        )
    ]
    return spark.createDataFrame(
        rows, "job_name string, pulled_at timestamp, row_count long"
    )


def show_old_copies(
    spark: SparkSession, warehouse: str, unused_for: timedelta = timedelta(0)
) -> DataFrame:
    """List table directories unused for at least the given duration, with file counts and sizes.

    Nothing is deleted. Run only while no job is writing.
    """
    store = Warehouse(spark, warehouse)
    cutoff = datetime.now(UTC) - unused_for
    rows = [
        (table_name, *stale_copy)
        for table_name in store.table_names()
        for stale_copy in list_stale_copies(store.table(table_name))
        if not unused_for or stale_copy.superseded_at <= cutoff
    ]
    return spark.createDataFrame(rows, f"table_name string, {STALE_COPY_SCHEMA}")


def run_sql(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run a Spark SQL query with the warehouse's published tables registered in the session."""
    open_warehouse(spark, warehouse)
    return spark.sql(query)


def compact_table(
    spark: SparkSession,
    warehouse: str,
    table: str,
    target_file_mb: float = TARGET_FILE_MB,
) -> DataFrame:
    """Compact a table's small files and list the superseded directories that can be deleted.

    Run only while no job is writing to the table.
    """
    store = Warehouse(spark, warehouse)
    with store.run() as ledger, ledger.step(table, "compact") as step:
        step.row_count = compact(store.table(table), target_file_mb)
    return spark.createDataFrame(
        zip(store.table(table).superseded()), "superseded_folder string"
    )


def publish_table(
    spark: SparkSession,
    warehouse: str,
    table: str,
    target: str | None = None,
    jdbc_url: str | None = None,
) -> None:
    """Publish a warehouse table for dashboards, to a JDBC database or else the Spark catalog."""
    if jdbc_url:
        publish_to_database(Warehouse(spark, warehouse), table, jdbc_url, target)
    else:
        publish_to_catalog(Warehouse(spark, warehouse), table, target)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if any job in a refresh failed."""
    options = vars(_build_parser(datetime.now(UTC)).parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    num_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    result = command(build_session(), **options)
    if result is None:
        return 0
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=60)
    is_refresh = command is JOBS["refresh_warehouse"]
    return int(is_refresh and not result.filter(result.status_code == FAILED).isEmpty())


def _build_parser(now: datetime) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    # Jobs never read the wall clock, so inject it here. A rerun in the same hour resumes a refresh.
    current_hour = now.replace(minute=0, second=0, microsecond=0)
    time_defaults = {"as_of": now.date(), "clock": current_hour, "restore_time": now}
    read_commands = (show_table, show_ledger, show_snapshots, show_old_copies, run_sql)
    for command in (
        *JOBS.values(),
        land_pull_files,
        *read_commands,
        compact_table,
        publish_table,
    ):
        description = inspect.getdoc(command).replace("``", "'")
        subparser = subparsers.add_parser(
            command.__name__,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(
                subparser,
                parameter,
                time_defaults.get(parameter.name, parameter.default),
            )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        subparser.set_defaults(command=command)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, default
) -> None:
    param_type = parameter.annotation
    is_optional = False
    if param_type is Pace:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help="keep running and poll this often: '1 minute'"
        )
        return
    flag = parameter.name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(
            f"--{flag}", action=argparse.BooleanOptionalAction, default=default
        )
        return
    if isinstance(param_type, UnionType):
        param_type, is_optional = get_args(param_type)[0], NoneType in get_args(
            param_type
        )
    is_collection = get_origin(param_type) in (Sequence, Collection)
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{flag}",
        type=_get_type_parser(get_args(param_type)[0] if is_collection else param_type),
        nargs="+" if is_collection else None,
        required=required,
        default=None if required else default,
        help=_FOLDER_HELP.get(parameter.name)
        or (None if required else _format_default_help(default)),
    )
    if is_optional and default is not None:
        parser.add_argument(
            f"--no-{flag}", dest=parameter.name, action="store_const", const=None
        )


def _format_default_help(default) -> str:
    display_value = (
        f"{default.total_seconds():g}s" if isinstance(default, timedelta) else default
    )
    return f"default: {display_value}"


def _get_type_parser(kind: type) -> Callable[[str], object]:
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: span,
    }
    return parsers.get(kind, kind)


def span(text: str) -> timedelta:
    """Parse a duration such as '45s', '10m', '6h' or '3d'."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})
