"""Date parsing, date keys and date dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.text import WHITESPACE, strip

_DAY_OR_MONTH_PATTERN = "([0-9]{1,2})"
_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_YEAR_LAST_PATTERN = "[-/.]".join(
    [_DAY_OR_MONTH_PATTERN, _DAY_OR_MONTH_PATTERN, _YEAR_PATTERN]
)
_YEAR_FIRST_PATTERN = "[-/.]".join(
    [_YEAR_PATTERN, _DAY_OR_MONTH_PATTERN, _DAY_OR_MONTH_PATTERN]
)
# Always matches the full string. Groups 1-3 or 4-6 capture the date parts; all six are empty for malformed input.
_DATE_PATTERN = rf"(?s)^(?:[{WHITESPACE}]*+(?:{_YEAR_LAST_PATTERN}|{_YEAR_FIRST_PATTERN})(?:[ T].*|[{WHITESPACE}]*+\z)|.*)"
_DAY_FIRST_REPLACEMENT = "$3$4-$2$5-$1$6"
_MONTH_FIRST_REPLACEMENT = "$3-$1-$2"

SUNDAY, SATURDAY = 1, 7


def parse_dayfirst_date(
    text: ColumnOrName, extra_formats: Sequence[str] = ()
) -> Column:
    """Parse a date string as day-month-year or year-month-day, falling back to month-day-year.

    Parts are separated by ``-``, ``/`` or ``.``, and any time component is ignored. Each value is
    parsed independently, so formats can be mixed. Anything else, including two-digit years, returns
    null unless it matches one of the Spark datetime patterns in ``extra_formats``.
    """
    candidates = (
        F.regexp_replace(text, _DATE_PATTERN, replacement).try_cast("date")
        for replacement in (_DAY_FIRST_REPLACEMENT, _MONTH_FIRST_REPLACEMENT)
    )
    fallbacks = (F.try_to_date(strip(text), pattern) for pattern in extra_formats)
    # Skip empty strings: they are common, and each failed cast incurs the cost of an exception.
    return F.when(as_column(text) != "", F.coalesce(*candidates, *fallbacks))


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def key_year(key: ColumnOrName = "date_key") -> Column:
    """Extract the year from a date key."""
    return (as_column(key) / 10000).cast("int")


def key_year_month(key: ColumnOrName = "date_key") -> Column:
    """Extract the year and month from a date key as a yyyyMM integer."""
    return (as_column(key) / 100).cast("int")


def date_key_to_month_start(key: ColumnOrName = "date_key") -> Column:
    """Return the first day of a date key's month."""
    return F.make_date(key_year(key), key_year_month(key) % 100, F.lit(1))


def date_key_to_date(key: ColumnOrName = "date_key") -> Column:
    """Convert a date key to a date."""
    return F.make_date(key_year(key), key_year_month(key) % 100, as_column(key) % 100)


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.dayofweek(date_col).isin(SUNDAY, SATURDAY)


def calendar_columns(date_col: ColumnOrName) -> list[Column]:
    """Build the ten date dimension columns. Names are in English and Sunday is day 1, regardless of locale."""
    return [
        date_key(date_col).alias("date_key"),
        as_column(date_col).alias("full_date"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.dayofmonth(date_col).alias("day"),
        F.dayofweek(date_col).alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        F.quarter(date_col).alias("quarter"),
        is_weekend(date_col).alias("is_weekend"),
    ]
