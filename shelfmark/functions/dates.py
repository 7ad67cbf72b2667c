"""Date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import null_unless_matches, split_on_whitespace

# Month names as they appear on the source site's review pages.
REVIEW_MONTHS = "Jan. Feb. Mar. April May Jun. July Aug. Sept. Oct. Nov. Dec.".split()

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_review_date(text: Column | str) -> Column:
    """Parse a leading date such as ``6 April 2022``, returning null if missing or invalid."""
    day, month, year = (F.get(split_on_whitespace(text), index) for index in range(3))
    # An unknown month has position 0, so it casts to null like any other invalid date.
    month_number = F.array_position(F.lit(REVIEW_MONTHS), month).cast("string")
    dash = F.lit("-")
    date_str = F.concat(year, dash, month_number, dash, day)
    return null_unless_matches(date_str, _YEAR_PATTERN + "-[0-9]+-[0-9]{1,2}").try_cast(
        "date"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if invalid."""
    return null_unless_matches(text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def start_of_week(date: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(date, F.weekday(date))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
