"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from starload.functions.hashing import content_key, row_hash, version_key
from starload.functions.temporal import (
    OPEN,
    date_key,
    day_bounds,
    hhmi_text,
    minute_key,
    utc_date,
    utc_minute_of_day,
)

__all__ = [
    "OPEN",
    "content_key",
    "date_key",
    "day_bounds",
    "hhmi_text",
    "minute_key",
    "row_hash",
    "utc_date",
    "utc_minute_of_day",
    "version_key",
]
