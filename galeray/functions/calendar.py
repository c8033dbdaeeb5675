"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def hours_in_month(date_col: Column | str) -> Column:
    """Return the number of hours in the month, counting leap days but ignoring DST transitions."""
    return F.dayofmonth(F.last_day(date_col)) * 24


def season(date_col: Column | str) -> Column:
    """Return the Northern Hemisphere season: `winter`, `summer` or `other`."""
    month = F.month(date_col)
    return (
        F.when(month.isin(*WINTER_MONTHS), "winter")
        .when(month.isin(*SUMMER_MONTHS), "summer")
        .otherwise("other")
    )
