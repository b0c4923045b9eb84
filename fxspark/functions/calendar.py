"""Calendar fields derived from a trade date."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, elt, lit, make_date, weekday

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def day_of_week(day: Column | str) -> Column:
    """Return the weekday name, `Mon` to `Sun`.

    Uses a lookup because `date_format` converts every row to a timezone-aware timestamp.
    """
    return elt(weekday(day) + 1, *map(lit, WEEKDAYS))


def month_name(day: Column | str) -> Column:
    """Return the month name, `January` to `December`."""
    return elt(F.month(day), *map(lit, MONTH_NAMES))


def weekday_order(weekday_name: Column) -> Column:
    """Return a sort key that orders weekday names starting from Monday."""
    return array_position(lit(list(WEEKDAYS)), weekday_name)


def trade_month() -> dict[str, Column]:
    """Return the `year` and `month` partition columns for quote tables."""
    return {"year": F.year("trade_date"), "month": F.month("trade_date")}


def month_start() -> Column:
    """Return the first day of a row's `year` and `month`. Filtering on it prunes partitions."""
    return make_date("year", "month", lit(1))


def month_number(year: Column, month: Column) -> Column:
    """Encode a year and month as a yyyyMM integer, such as 202301."""
    return 100 * year + month


def date_literal(day: date) -> Column:
    """Build a date literal. `lit` fails on years before 1000, which a typo can produce."""
    return lit(day.isoformat()).cast("date")


def in_months(month_starts: Iterable[date]) -> Column:
    """Check whether a row's `year` and `month` match any of the given month start dates."""
    return month_start().isin(*map(date_literal, month_starts))


def naive_timestamp(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, which is independent of the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
