"""Marts that analysts define in a SQL file."""

import re
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetloom.functions.times import DEFAULT_AS_OF
from fleetloom.plans.marts import Mart
from fleetloom.staging.catalog import STAGING_JOBS

EXAMPLE_SQL_PATH = Path(__file__).parent / "definitions" / "client_patch_compliance.sql"


def create_sql_mart(name: str, query: str) -> Mart:
    """Create a mart from a single Spark SQL query.

    The query can reference the staged rows of all landed pulls as ``staged_<dataset>``, and the
    as-of date as ``:as_of``. It runs as a subquery, so mutating statements fail to parse.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    inputs = {f"staged_{job.dataset}": job for job in STAGING_JOBS}
    inputs = {view: job for view, job in inputs.items() if view in tokens}
    if not inputs:
        raise ValueError(f"The query for {name!r} reads no staged dataset")
    ctes = ", ".join(f"{view} AS (SELECT * FROM {{{view}}})" for view in inputs)
    body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")

    def transform(*staged: DataFrame, as_of: date) -> DataFrame:
        statement = f"WITH {ctes} SELECT * FROM (\n{body}\n)"
        return staged[0].sparkSession.sql(
            statement, {"as_of": as_of}, **dict(zip(inputs, staged))
        )

    return Mart(name, tuple(inputs.values()), transform, labels={})


def mart_from_sql_file(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    sql_file: str | None = None,
    name: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    newest_only: bool = False,
) -> DataFrame:
    """Run a SQL file against the staged data and overwrite the mart table ``name`` with the result.

    ``name`` defaults to the file's stem, and ``sql_file`` to the bundled patch compliance report.
    With ``newest_only``, the query reads only the latest pull of each feed.
    """
    path = Path(sql_file or EXAMPLE_SQL_PATH)
    mart = create_sql_mart(name or path.stem, path.read_text(encoding="utf-8"))
    return mart.run_alone(spark, landing, warehouse, as_of, newest_only)
