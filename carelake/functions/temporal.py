"""Date and time helpers for strict parsing, durations, ages and reporting periods."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    make_date,
    month,
    trunc,
    unix_micros,
    when,
    year,
)

from carelake.functions.numeric import ColumnOrName, column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
DAYS_PER_YEAR = 365.25

# Spark's casts also accept partial dates ("2021"), padding and zone offsets, so validate the format first.
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"


def text_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a date. Returns null for other formats and invalid dates."""
    text = column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def text_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, allowing fractional seconds and a space separator. Returns null if invalid."""
    text = column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def day_start(day: date) -> Column:
    """Return the timestamp at the start of the day."""
    return lit(day).cast("timestamp")


def day_end(day: date) -> Column:
    """Return the exclusive end of the day, which is the start of the next day."""
    return day_start(day + timedelta(days=1))


def years_before(day: date, years: int) -> date:
    """Subtract calendar years from a date. February 29 falls back to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def year_start(day: date) -> date:
    return date(day.year, 1, 1)


def in_period(
    date_col: ColumnOrName, start_date: date, end_date: date | None = None
) -> Column:
    """Check whether a date or timestamp is in the inclusive date range. Omit ``end_date`` for no upper bound."""
    start_filter = column(date_col) >= lit(start_date)
    return (
        start_filter
        if end_date is None
        else start_filter & (column(date_col) < lit(end_date + timedelta(days=1)))
    )


def text_in_period(
    text: ColumnOrName, start_date: date, end_date: date | None = None
) -> Column:
    """Like ``in_period``, but compare raw date or timestamp strings to allow predicate pushdown.

    ISO strings sort chronologically. Malformed values may also pass, so parse the remaining rows to exclude them.
    """
    start_filter = column(text) >= start_date.isoformat()
    return (
        start_filter
        if end_date is None
        else start_filter & (column(text) < (end_date + timedelta(days=1)).isoformat())
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def whole_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes, truncated toward zero."""
    return minutes_between(start, end).cast("long")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed 24-hour periods, rounded down. Use ``datediff`` for calendar days."""
    return floor(micros_between(start, end) / MICROS_PER_DAY)


def days_since(date_col: ColumnOrName, as_of: date) -> Column:
    return datediff(lit(as_of), date_col)


def years_since(date_col: ColumnOrName, as_of: date) -> Column:
    """Return the elapsed time in fractional years, using the average year length."""
    return days_since(date_col, as_of) / DAYS_PER_YEAR


def completed_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years, which is negative if the birth date is after ``as_of``."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("int")


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(date_col, "week")


def sunday_based_weekday(date_col: ColumnOrName) -> Column:
    """Return the weekday from 0 (Sunday) to 6 (Saturday). Spark's ``weekday`` starts at Monday."""
    return dayofweek(date_col) - 1


def weekday_name(weekday: ColumnOrName, pattern: str = "EEEE") -> Column:
    """Return the English name for a weekday number, where 0 is Sunday."""
    reference_sunday = date(2023, 1, 1)
    return date_format(date_add(lit(reference_sunday), column(weekday)), pattern)


def month_name(month_number: ColumnOrName) -> Column:
    return date_format(make_date(lit(2000), month_number, lit(1)), "MMMM")
