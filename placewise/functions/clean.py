"""Cleaning expressions for the dirt the raw tables carry."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_region(col) -> Column:
    """Region text with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def nan_to_null(col) -> Column:
    """A double column with NaN turned into SQL NULL (both mean missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def finite(col) -> Column:
    """True when a numeric value is neither null, NaN nor infinite."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# Accepted placement day text: a date, optionally followed by a time of day
# after a space or a 'T'.
DAY_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}:\d{2})?$"


def parse_day(col) -> Column:
    """Parse placement day text into a DATE, or NULL when it is not valid.

    Accepts ``YYYY-MM-DD`` optionally followed by `` HH:MM:SS`` or
    ``THH:MM:SS`` (the time is truncated away).  The date must exist on the
    calendar and the time must be a valid time of day; anything else is NULL.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    date_part = F.regexp_extract(c, DAY_TEXT_PATTERN, 1)
    time_part = F.regexp_extract(c, DAY_TEXT_PATTERN, 2)
    day = F.try_to_timestamp(date_part, F.lit("yyyy-MM-dd")).cast("date")
    # try_to_timestamp rejects impossible times such as 25:61:00.
    valid_time = (time_part == "") | F.try_to_timestamp(
        F.concat(date_part, F.lit(" "), F.substring(time_part, 2, 8)),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    ).isNotNull()
    return F.when(c.rlike(DAY_TEXT_PATTERN) & valid_time, day)
