"""Column expressions that derive attributes from a single device record."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, rint, split, try_divide, when

from fleetloom.functions.text import (
    regexp_extract_or_null,
    label_by_keyword,
    matches,
    strip,
)
from fleetloom.functions.times import to_micros, micros_between

STALE_AFTER = timedelta(days=30)

# Keywords matched against the lowercased OS string; the first match takes precedence.
OS_FAMILIES = {"Microsoft": ["windows"], "Linux": ["linux"], "MacOS": ["mac"]}
WINDOWS_EDITIONS = {
    "Workstation": [" pro", " home", " workstations", " business"],
    "Enterprise": ["enterprise"],
    "IoT": ["iot"],
}

# Captures the OS name and three-part build. Anchored to line starts to stay linear on long strings.
OS_NAME_BUILD_PATTERN = r"(?m)^(.*)\s(\d+\.\d+\.\d+)"

# Captures the release ('10', '2012 R2'), like group 2 of ^(\w{5,}\s)+([\dA-Z.]{1,4}\s?(R2)?).
# Uses possessive quantifiers, as backtracking over thousands of words overflows the JVM stack.
OS_RELEASE_PATTERN = (
    r"^(?:(?:\w{5,}+\s(?![\dA-Z.]))*+\w{5,}+\s)++([\dA-Z.]{1,4}\s?(?:R2)?)"
)

# Default hostnames assigned by AWS.
CLOUD_HOSTNAME_PATTERN = r"^(EC2AMAZ|WSAMZN|IP-)\b"


def os_build(operating_system: Column) -> Column:
    """Extract the build number, such as '10.0.19045', from an OS string."""
    return regexp_extract_or_null(operating_system, OS_NAME_BUILD_PATTERN, 2)


def os_columns(operating_system: Column) -> dict[str, Column]:
    """Parse an OS string into name, build, family, edition, LTS flag and release columns."""
    os_lower = lower(coalesce(operating_system, lit("")))
    family = label_by_keyword(os_lower, OS_FAMILIES, "Unknown")
    edition = label_by_keyword(os_lower, WINDOWS_EDITIONS, "Standard")
    return {
        "os_name": regexp_extract_or_null(operating_system, OS_NAME_BUILD_PATTERN, 1),
        "os_build": os_build(operating_system),
        "os_type": family,
        "os_release_edition": when(family == "Microsoft", edition),
        "os_is_lts": os_lower.contains(" lts"),
        "release_info": strip(
            regexp_extract_or_null(operating_system, OS_RELEASE_PATTERN)
        ),
    }


def parse_build_numbers(build: Column) -> Column:
    """Parse a build into a sortable array of three numbers, or null if it is malformed."""
    valid_build = when(build.rlike(r"^\d{1,38}\.\d{1,38}\.\d{1,38}\z"), build)
    return split(valid_build, r"\.").cast("array<decimal(38,0)>")


def is_server(category: Column) -> Column:
    """Return whether the device category is any type of server."""
    return coalesce(lower(category).contains("server"), lit(False))


def is_cloud_host(upper_hostname: Column) -> Column:
    """Return whether the uppercased hostname belongs to a cloud workspace."""
    return matches(upper_hostname, CLOUD_HOSTNAME_PATTERN)


def stale_flag(time: Column | str, clock: Column | str) -> Column:
    """Return 1 if ``time`` is more than 30 days before ``clock``, otherwise 0 (also for nulls)."""
    return when(micros_between(time, clock) > to_micros(STALE_AFTER), 1).otherwise(0)


def patch_percentage(installed: Column, pending: Column) -> Column:
    """Return the percentage of approved patches that are installed, or 0 if none are approved.

    The result is rounded half-even to 2 decimal places.
    """
    installed_count = installed.cast("double")
    approved_count = installed_count + pending
    # Round in basis points, where every tie ends in .5 and is exactly representable as a double.
    return when(approved_count == 0, 0.0).otherwise(
        rint(try_divide(installed_count * 10_000, approved_count)) / 100
    )
