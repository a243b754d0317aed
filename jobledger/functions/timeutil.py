"""Timestamp literals and arithmetic in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time given to a job that was never submitted, so that it sorts first.
NEVER_SUBMITTED = datetime(1900, 1, 1, tzinfo=timezone.utc)


def as_utc(value: str | datetime) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM:SS]`` text or a datetime as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("T", " ").rstrip("Z")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def epoch_micros(value: datetime) -> int:
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(as_utc(value))))


def minus_seconds(value: str | datetime, seconds: float) -> Column:
    """``value - seconds`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(as_utc(value)) - int(round(seconds * 1_000_000))))


def plus_micros(ts: Column, micros: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)
