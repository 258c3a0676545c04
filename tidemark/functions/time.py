"""Timestamp text and epoch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instant as tick messages carry it: seconds, an optional fraction of
# one to six digits, and a zone that is Z or a signed hh:mm offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def iso_timestamp(text: Column) -> Column:
    """Parse ISO text to a UTC instant; anything else (a date alone, no zone,
    seven fraction digits, an impossible date) gives null."""
    return F.when(
        text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text, F.lit(_PATTERN))
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, the fraction dropped."""
    return F.unix_seconds(ts)


def truncate_utc(unit: str, ts: Column) -> Column:
    """Start of the UTC minute, hour or day holding ``ts`` (session zone UTC)."""
    return F.date_trunc(unit, ts)
