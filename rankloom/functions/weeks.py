"""ISO-8601 weeks of event times."""

from __future__ import annotations

from pyspark.sql import functions as F


def iso_week_columns(ts_seconds):
    """ISO-8601 year and week of a time in seconds since 1970-01-01 UTC, independent of session zone."""
    day = F.date_from_unix_date(F.floor(ts_seconds / F.lit(86400)).cast("int"))
    return (F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
            F.weekofyear(day).cast("int").alias("iso_week"))
