"""Date rules: strict parsing of delivered date text, UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered dates must be written exactly as four, two and two digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"

_MICROS_PER_DAY = 86_400_000_000


def strict_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real calendar day, else null.

    The shape check rejects near misses such as ``2024-3-7``, a leading space
    or a time suffix; ``try_to_date`` then rejects impossible days such as
    ``2023-02-30`` without failing the job under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    well_formed = (F.length(c) == 10) & c.rlike(DATE_TEXT_PATTERN)
    return F.when(well_formed, F.try_to_date(c, fmt))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
