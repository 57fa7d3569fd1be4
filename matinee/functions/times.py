"""Date and timestamp expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loaded rows use epoch seconds and web tier rows use milliseconds. Values above this threshold are milliseconds.
MAX_EPOCH_SECONDS = 10**11

SECONDS_PER_DAY = 86_400

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
LONG_DATE_PATTERN = r"\A([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_millis(ts: Column) -> Column:
    """Return whether an epoch timestamp is in milliseconds."""
    return ts > MAX_EPOCH_SECONDS


def in_seconds(ts: Column) -> Column:
    """Normalize a timestamp in seconds or milliseconds to whole epoch seconds."""
    return F.when(is_millis(ts), F.call_function("div", ts, F.lit(1000))).otherwise(ts)


def to_year_month(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``yyyyMM`` integer such as 202412, which is cheap to group by."""
    utc_date = F.date_from_unix_date(
        F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )
    return F.year(utc_date) * 100 + F.month(utc_date)


def format_year_month(year_month: Column) -> Column:
    """Format a ``yyyyMM`` integer as a zero-padded six-digit string."""
    return F.lpad(year_month.cast("string"), 6, "0")


def release_date(text: Column) -> Column:
    """Parse dates like ``'March 4, 1998'`` or ``'1998-03-04'``; return null for other formats and invalid dates."""
    month_name, day, year = (
        F.regexp_extract(text, LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(F.lit(list(MONTH_NAMES)), month_name)
    normalized_long_date = F.when(
        month > 0, F.concat_ws("-", year, month.cast("string"), day)
    )
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), text)
        .otherwise(normalized_long_date)
        .try_cast("date")
    )
