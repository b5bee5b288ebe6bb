"""Expressions for business date strings and local timestamps (``timestamp_ntz``).

None of these expressions depends on the session's time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.records import is_true

# The nightly run starts at this hour of the day after the business day.
NIGHTLY_RUN_HOUR = 6


def format_iso_date(fecha: Column) -> Column:
    """Reformat ``yyyyMMdd`` as ``yyyy-MM-dd`` without validating the date."""
    dash = F.lit("-")
    return F.concat(
        fecha.substr(1, 4), dash, fecha.substr(5, 2), dash, fecha.substr(7, 2)
    )


def to_business_month(fecha: Column) -> Column:
    """Extract ``yyyyMM`` from a business date without validating it."""
    return fecha.substr(1, 6)


def is_calendar_date(fecha: Column) -> Column:
    """Check for the ``yyyyMMdd`` pattern with a year in 1900-2099, ignoring month lengths."""
    return fecha.rlike(r"\A(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\z")


def parse_business_date(fecha: Column) -> Column:
    """Parse a strict ``yyyyMMdd`` date, returning null for invalid input."""
    return F.when(
        fecha.rlike(r"\A(?!0000)[0-9]{8}\z"), format_iso_date(fecha).try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def to_business_date(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd``."""
    return F.replace(timestamp.cast("date").cast("string"), F.lit("-"))


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``F.lit`` would shift it by the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add the given number of minutes to a timestamp."""
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must divide 60 evenly."""
    minute = F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return add_minutes(midnight, F.hour(timestamp) * 60 + minute - minute % minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("interval second").cast("decimal(19,6)")


def is_late_arriving() -> Column:
    """Check whether a row missed its nightly run; false if it lacks a load time or valid date."""
    midnight = parse_business_date(F.col("fecha")).cast("timestamp_ntz")
    return is_true(
        F.col("fecha_carga") >= add_minutes(midnight, (24 + NIGHTLY_RUN_HOUR) * 60)
    )
