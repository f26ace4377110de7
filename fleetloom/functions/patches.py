"""Column expressions that derive fields from a patch event's free text and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, split, try_divide, unix_millis, when

from fleetloom.functions.text import regexp_extract_or_null
from fleetloom.functions.times import MILLIS_PER_MINUTE

# Patterns for the update title. The leading anchors don't change what matches; they keep
# matching linear on long strings.
PATCH_TITLE_PATTERN = r"(?<![^'(])([^'(]+)\s"
KB_ID_PATTERN = r"(?m)^.*\((KB\d+)\)"

# Patterns for lines in the installer output.
PATCH_HRESULT_PATTERN = r"HResult\s+:\s(0x\w+)"
JOB_HRESULT_PATTERN = r"HResult\s+:\s(\d+x\w+)\n"
UPDATE_SOURCE_PATTERN = r"Update Source\s+:\s(\w+)"
MESSAGE_TEXT_PATTERN = r"Message Text\s+:\s(.*)"

# Maps each output field to its source column and extraction pattern.
PATCH_FIELD_PATTERNS = {
    "patch_title": ("title", PATCH_TITLE_PATTERN),
    "kb_id": ("title", KB_ID_PATTERN),
    "hresult": ("result", PATCH_HRESULT_PATTERN),
    "update_source": ("result", UPDATE_SOURCE_PATTERN),
    "message_text": ("result", MESSAGE_TEXT_PATTERN),
}


def extract_patch_fields(title: Column, result: Column) -> dict[str, Column]:
    """Extract the short title, KB id, HRESULT, update source and message; null where absent."""
    source_cols = {"title": title, "result": result}
    return {
        name: regexp_extract_or_null(source_cols[source], pattern)
        for name, (source, pattern) in PATCH_FIELD_PATTERNS.items()
    }


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines, keeping blank ones. Null or empty input gives an empty array."""
    return when(text != "", split(text, "\n")).otherwise(array().cast("array<string>"))


def install_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end`` to 4 places, using decimal arithmetic."""
    duration_millis = (unix_millis(end) - unix_millis(start)).cast("decimal(18,0)")
    return F.round(duration_millis / MILLIS_PER_MINUTE, 4).cast("decimal(18,4)")


def count_outcomes(success: Column) -> list[Column]:
    """Return the ``succeeded`` and ``failed`` count aggregates. Both exclude null outcomes."""
    return [count_if(success).alias("succeeded"), count_if(~success).alias("failed")]


def failure_rate(succeeded: Column, failed: Column) -> Column:
    """Return the fraction of known outcomes that failed, or null if there are none."""
    return try_divide(failed, succeeded + failed)
