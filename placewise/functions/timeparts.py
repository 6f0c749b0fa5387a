"""Calendar expressions for hourly traffic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of day, both ends inclusive: peak 9-17, night 22-6,
# shoulder for the hours in between.
PEAK_HOURS = (9, 17)
NIGHT_START, NIGHT_END = 22, 6


def daypart(ts) -> Column:
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return (
        F.when(h.between(*PEAK_HOURS), F.lit("peak"))
        .when((h >= NIGHT_START) | (h <= NIGHT_END), F.lit("night"))
        .otherwise(F.lit("shoulder"))
    )


def is_weekend(ts) -> Column:
    """True on Saturday and Sunday (weekday() counts Monday as 0)."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts) >= 5


def hours_between(start, end) -> Column:
    """(end - start) in hours, as a double, for TIMESTAMP_NTZ columns."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(3.6e9)


def event_instant(ts) -> Column:
    """A TIMESTAMP instant for a TIMESTAMP_NTZ value, independent of the session time zone.

    Streaming watermarks need instants; reading the wall-clock value as UTC
    keeps the mapping one-to-one and order-preserving everywhere.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)
