"""Validation of free-text time zone names and conversion to local time."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import convert_timezone, expr, hour, lit

from fleetloom.functions.times import to_utc_ntz


def valid_timezone_or_null(spark: SparkSession, column: str) -> Column:
    """The column's text if it is exactly an IANA name such as 'Europe/Berlin', else null.

    The names come from the JVM that converts the times, because a name it lacks would fail the job.
    """
    available_zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    zone_literals = [
        f"'{zone_id}'"
        for zone_id in sorted(available_zone_ids.strip("[]").split(", "))
        if "/" in zone_id and not zone_id.startswith("SystemV/")
    ]
    return expr(f"IF({column} IN ({', '.join(zone_literals)}), {column}, NULL)")


def local_hour(time: Column | str, zone: Column) -> Column:
    """Return the local hour of ``time`` in ``zone``, accounting for daylight saving time."""
    return hour(convert_timezone(lit("UTC"), zone, to_utc_ntz(time)))
