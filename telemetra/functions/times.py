"""Instant parsing and formatting that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant with seconds, up to nine fraction digits and a zone of Z or +hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# The same, also accepting a compact +hhmm offset (edge log files).
ISO_INSTANT_LENIENT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"

# Date, T or a space, and a time with seconds, but no zone.
ZONELESS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column, lenient: bool = False, zoneless: bool = False) -> Column:
    """Timestamp of an ISO-8601 instant text, truncated to microseconds; null if not one.

    Zoneless and date-only texts are rejected even though a plain cast would accept them.  With
    ``zoneless``, a date and time without a zone is read as UTC.
    """
    pattern = ISO_INSTANT_LENIENT if lenient else ISO_INSTANT
    instant = F.when(text.rlike(pattern), text.try_cast("timestamp"))
    if zoneless:
        instant = instant.when(text.rlike(ZONELESS), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return instant


def truncate_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def floor_to(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding the instant."""
    micros = F.unix_micros(ts)
    size = F.lit(size_ms * 1000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text with six fraction digits and Z, e.g. 2026-03-02T10:00:00.000000Z."""
    micros = F.unix_micros(ts)
    rem = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((micros - rem) / F.lit(MICROS_PER_DAY)).cast("int"))
    secs = (rem / 1_000_000).cast("long")
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06dZ",
            day.cast("string"),
            (secs / 3600).cast("int"),
            F.pmod(secs / 60, F.lit(60)).cast("int"),
            F.pmod(secs, F.lit(60)).cast("int"),
            F.pmod(rem, F.lit(1_000_000)).cast("int"),
        ),
    )
