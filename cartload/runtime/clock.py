"""Timestamp helpers. All jobs represent time as timezone-naive UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to naive UTC. Naive input is assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_literal(timestamp: datetime | None = None) -> Column:
    # Pass a string, since a datetime literal would be shifted by the system time zone.
    return F.lit(utc(timestamp).isoformat()).cast("timestamp_ntz")
