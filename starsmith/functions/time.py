"""Zone-less timestamps handled without the session time zone.

Receive and store times are wall-clock values (``timestamp_ntz``).  Casting
them to Spark's zoned ``timestamp`` goes through the session time zone, which
moves wall-clock times inside a daylight-saving gap and can reorder values
around it.  These expressions work on the wall-clock value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def wall_clock_digits(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a wall-clock timestamp, read from its own text."""
    text = F.substring(ts.cast("string"), 1, 19)
    return F.regexp_replace(text, F.lit("[^0-9]"), F.lit(""))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp; keeps its order.

    Built from the value's calendar fields, which zone-less timestamps give
    without any time zone, so the count is pure calendar arithmetic.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)  # with the fraction, to the microsecond
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def as_event_time(ts: Column) -> Column:
    """A zoned timestamp with the same microsecond count, for watermarks."""
    return F.timestamp_micros(wall_clock_micros(ts))
