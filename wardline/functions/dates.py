"""Calendar arithmetic of the layouts.

Dates are calendar dates in UTC (the session time zone is pinned to UTC);
times of day are dropped before any difference is taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of dates in the layouts.
MMDDYYYY = "MMddyyyy"
YYYYMMDD = "yyyyMMdd"
# Infants are aged in days below this many days.
INFANT_DAYS = 366


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end``; negative when end is earlier."""
    return F.datediff(end, start)


def age_in_days(birth: Column, at: Column) -> Column:
    """Infant age in days: at least 1 below 366 days, otherwise (or unknown) 0."""
    days = days_between(birth, at)
    return F.when(days < INFANT_DAYS, F.greatest(days, F.lit(1))).otherwise(F.lit(0))


def completed_years(birth: Column, at: Column) -> Column:
    """Completed years from ``birth`` to ``at``.

    A 29 February birthday advances on 28 February in common years, and a
    negative span is truncated toward zero.  Null if either date is null.
    """
    years = F.year(at) - F.year(birth)
    anniversary = F.add_months(birth, years * 12)
    forward = years - F.when(anniversary > at, 1).otherwise(0)
    backward = years + F.when(anniversary < at, 1).otherwise(0)
    return F.when(at >= birth, forward).when(at < birth, backward)


def age_band(years: Column, width: int) -> Column:
    """Age band floor((years + 1) / width) as at least two digits; null stays null."""
    band = F.floor((years + 1) / width).cast("int")
    return F.when(years.isNotNull(), F.format_string("%02d", band))


def adjusted_stay(stay_days: Column) -> Column:
    """Length of stay, at least 1; a null stay stays null."""
    return F.when(stay_days < 1, F.lit(1)).otherwise(stay_days)


def weekday_code(d: Column) -> Column:
    """Sunday 1, Monday 2 ... Friday 6, Saturday 0."""
    return F.dayofweek(d) % 7


def parse_date_text(text: Column) -> Column:
    """Parse date text given as MMddyyyy, yyyyMMdd, MM/dd/yyyy or an ISO form; null when nothing fits."""
    return F.coalesce(
        F.try_to_date(text, MMDDYYYY),
        F.try_to_date(text, YYYYMMDD),
        F.try_to_date(text, "M/d/yyyy"),
        F.try_to_date(text),
    )
