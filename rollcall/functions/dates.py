"""Date and time helpers, mainly for traced dates, which vary in format and may be partial."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    timestamp_add,
    unix_micros,
    when,
)

from rollcall.functions.text import extract_digits

MONTH_DAY = "month_day"
DAY = "day"


def get_imputed_part(digits: Column | str) -> Column:
    """Return the part ``impute_partial_date`` fills in: ``month_day``, ``day`` or null if none."""
    length = F.length(digits)
    return when(length == 4, MONTH_DAY).when(length == 6, DAY)


def impute_partial_date(digits: Column | str) -> Column:
    """Pad a YYYY or YYYYMM value to the first day of the period; other lengths pass through."""
    length = F.length(digits)
    return concat(
        digits, when(length == 4, "0101").when(length == 6, "01").otherwise("")
    )


def hyphenate(digits: Column | str) -> Column:
    """Join digits 1-4, digits 5-6 and the remainder with hyphens, without validating the date."""
    return regexp_replace(digits, "^([0-9]{0,4})([0-9]{0,2})", "$1-$2-")


def repair_date(text: Column | str) -> Column:
    """Normalize a traced date to the registry's string format.

    Invalid input stays visible instead of becoming blank: ``UNKNOWN`` becomes ``--``, which is then
    reported as a discrepancy.
    """
    return hyphenate(impute_partial_date(extract_digits(text)))


def try_parse_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD date in years 1 to 9999, returning null for anything else."""
    well_formed = regexp_substr(text, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return well_formed.try_cast("date")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("microsecond", unix_micros(timestamp), epoch)


def date_literal(day: date | None) -> Column:
    """Convert a Python date of any year, or ``None``, to a date literal."""
    return expr(f"date'{day.isoformat()}'" if day else "date(null)")


def time_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive values are treated as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return expr(f"timestamp_ntz'{moment.isoformat()}'")
