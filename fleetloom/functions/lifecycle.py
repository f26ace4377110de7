"""Column expressions for parsing OS release cycle names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, when

from fleetloom.functions.text import regexp_extract_or_null, label_by_keyword

# Keywords matched against the lowercased release label; the first match takes precedence.
EDITION_KEYWORDS = {"IoT": ["iot"], "Enterprise": ["(e)"], "Workstation": ["(w)"]}

# Cycle name patterns: a half-year version ('22H2'), a year ('2019'), the last service
# pack, and the long format '10, version 22H2 (E)(W)'.
HALF_YEAR_VERSION_PATTERN = r"^(\d{2}[A-Z]\d)"
LEADING_YEAR_PATTERN = r"^(\w{4})"
SERVICE_PACK_PATTERN = r"(?s)^.*(SP\d+)"
LONG_CYCLE_NAME_PATTERN = r"^(\d{2}),\sversion\s(\w{4})\s?([()EWLTSIoT]+)"


def release_columns(cycle: Column, label: Column) -> dict[str, Column]:
    """Derive the model, version, service pack, edition and the release as devices report it."""
    year = regexp_extract_or_null(cycle, LEADING_YEAR_PATTERN)
    model = regexp_extract_or_null(label, r"^(\S+)")
    version = coalesce(
        regexp_extract_or_null(cycle, HALF_YEAR_VERSION_PATTERN),
        when(cycle.contains("-R2"), "R2"),
        year,
    )
    release = coalesce(version, model)
    r2_release = when(release.startswith("R2"), concat(year, lit(" R2")))
    return {
        "release_model": model,
        "release_version": version,
        "service_pack": regexp_extract_or_null(cycle, SERVICE_PACK_PATTERN),
        "os_release_edition": label_by_keyword(
            lower(label), EDITION_KEYWORDS, "Standard"
        ),
        "release_info": coalesce(r2_release, release),
    }


def parse_long_cycle_name(cycle: Column) -> dict[str, Column]:
    """Parse a long-format cycle name into its OS number, release name and edition codes."""
    fields = ["os_number", "release_name", "edition"]
    return {
        field: regexp_extract_or_null(cycle, LONG_CYCLE_NAME_PATTERN, group)
        for group, field in enumerate(fields, 1)
    }
