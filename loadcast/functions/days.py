"""Date functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^ *((?:19|20)[0-9]{2}[/-][0-9]{1,2}[/-][0-9]{1,2})(?: |\z)"


def parse_date(text: Column | str = "stat_cycle") -> Column:
    """Parse a date string, returning null if it is invalid.

    Accepts valid dates in 1900-2099 as year, month and day separated by ``/`` or ``-``, with
    optional zero padding. Leading spaces and any space-separated suffix (e.g. a time) are ignored.
    """
    date_str = F.regexp_extract(text, _DAY_PATTERN, 1)
    return F.replace(date_str, F.lit("/"), F.lit("-")).try_cast("date")


def epoch_seconds(day: Column | str) -> Column:
    """Return the Unix timestamp, in seconds, of midnight UTC on the given date."""
    return F.unix_date(day) * 86400.0


def meter_day_key(meter_id: Column | str, day: Column | str) -> Column:
    """Build the composite key ``<meter_id>,<YYYY-MM-DD>``, or null if the date is null."""
    return F.concat(meter_id, F.lit(","), day)


def add_days_as_string(day: Column | str, days: int) -> Column:
    """Add ``days`` (may be negative) to a date and format it as zero-padded ``YYYY/MM/DD``."""
    return F.replace(F.date_add(day, days).cast("string"), F.lit("-"), F.lit("/"))


def add_months_as_string(day: Column | str, months: int) -> Column:
    """Add ``months`` to a date, clamping to month end, and format it as unpadded ``Y/M/D``."""
    shifted = F.add_months(day, months)
    return F.concat(
        F.year(shifted), F.lit("/"), F.month(shifted), F.lit("/"), F.day(shifted)
    )
