"""Timestamp and sort key helpers that do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / timedelta(days=1).total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))


def position(*keys: Column | str) -> Column:
    """Build a composite sort key: an array of integers compared lexicographically."""
    return F.array(*keys).cast("array<bigint>")


def time_sort_key(timestamp: Column | str, *tiebreakers: Column | str) -> Column:
    """Build a sort key that orders by timestamp, then by the tiebreakers."""
    return position(F.unix_micros(timestamp), *tiebreakers)


def sort_key_timestamp(sort_key: Column) -> Column:
    """Extract the timestamp from a key built by ``time_sort_key``."""
    return F.timestamp_micros(sort_key[0])
