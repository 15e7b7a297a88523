"""Date arithmetic independent of the session time zone and locale."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.columns import as_column, literal_array

# Date dimension attributes for grouping and filtering, each a function of a date column.
CALENDAR_ATTRIBUTES = {
    "date_key": as_column,
    "day_of_month": lambda day: F.dayofmonth(day).cast("smallint"),
    "month_number": lambda day: F.month(day).cast("smallint"),
    "month_start": lambda day: F.trunc(day, "month"),
    "month_end": F.last_day,
    "month_name": lambda day: F.date_format(day, "MMM"),
    "quarter_number": lambda day: F.quarter(day).cast("smallint"),
    "quarter_start": lambda day: F.trunc(day, "quarter"),
    "quarter_label": lambda day: F.date_format(day, "QQQ yyyy"),
    "year_number": lambda day: F.year(day).cast("smallint"),
    "year_month": lambda day: F.date_format(day, "yyyy-MM"),
    "is_month_end": lambda day: as_column(day) == F.last_day(day),
}


def date_literal(day: date | None) -> Column:
    """Return a date literal. ``None`` gives a null date, which matches no comparison."""
    return F.lit(day and day.isoformat()).cast("date")


def month_ordinal(day: Column | str) -> Column:
    """Return a consecutive month index, so that months can be subtracted and enumerated."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start_of(ordinal: Column | str) -> Column:
    """Return the first day of the month for a :func:`month_ordinal`."""
    ordinal = as_column(ordinal)
    return F.make_date(F.floor(ordinal / 12).cast("int"), ordinal % 12 + 1, F.lit(1))


def month_end_of(ordinal: Column | str) -> Column:
    """Return the last day of the month for a :func:`month_ordinal`."""
    return F.last_day(month_start_of(ordinal))


def count_dates_before(sorted_dates: Sequence[date], day: Column | str) -> Column:
    """Count the dates before ``day`` in an ascending sequence, using a per-day lookup table."""
    ordinals = [value.toordinal() for value in sorted_dates]
    counts = [
        bisect_left(ordinals, ordinal)
        for ordinal in range(ordinals[0], ordinals[-1] + 2)
    ]
    offset = F.datediff(day, date_literal(sorted_dates[0]))
    clamped_offset = F.least(F.greatest(offset, F.lit(0)), F.lit(len(counts) - 1))
    return F.get(literal_array(counts, "int"), clamped_offset)
