"""Independent reference implementations of the jobs, as DuckDB SQL over the landing tables.

Each package stores its queries in ``sql/<job>.sql``. They favour readability over scalability, and
the tests compare every job with its reference query. A query can select from another by file name
or from the shared steps in ``sql/steps/``, and can use the ``$name(...)`` macros below.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

_SQL_MACROS = {
    "object": "if(try(json_type({0})) = 'OBJECT', {0}, NULL)",
    "text": "if(json_type({0}, {1}) = 'VARCHAR', json_extract_string({0}, {1}), NULL)",
    "flag": "if(json_type({0}, {1}) = 'BOOLEAN', json_extract_string({0}, {1}) = 'true', NULL)",
    "integer": "try_cast(if(json_type({0}, {1}) LIKE '%INT', {0} ->> {1}, NULL) AS BIGINT)",
    "number": "try_cast(json_extract({0}, {1})::VARCHAR AS DOUBLE)",
    "millis": (
        "make_timestamptz(if({0} BETWEEN -9214560000000 AND 9214646399999, {0}, NULL) * 1000)"
    ),
    "date": "try_cast(if(regexp_full_match({0}, '\\d{{4}}-\\d\\d-\\d\\d'), {0}, NULL) AS DATE)",
    "utc": "make_timestamp(epoch_us({0}))",
    "strip": "regexp_replace({0}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')",
}


def list_crosscheck_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_crosscheck_sql(job_name: str) -> str:
    """Build a self-contained query for ``job_name``, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = _files()[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _files() and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = f"{name} AS (\n{sql})"

    add_cte(job_name)
    query = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {job_name}"
    return re.sub(r"\$(\w+)\(([^()]*)\)", _expand_macro, query)


def _expand_macro(call: re.Match) -> str:
    return _SQL_MACROS[call[1]].format(*call[2].split(", "))


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/**/*.sql")}
