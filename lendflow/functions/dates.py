"""Calendar column expressions: completed years, month steps, report formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report formats: day and month with two digits, four-digit year.
REPORT_DATE = "dd/MM/yyyy"
MONTH_YEAR = "MMyyyy"


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def prior_year_bounds(process_date: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open range [1 Jan, 1 Jan next) of the calendar year before ``process_date``.

    A plain range on the date column is pushed into the Parquet scan, where
    ``year(col) = y`` is not.
    """
    year = process_date.year - 1
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def _is_month_end(d: Column) -> Column:
    return d == F.last_day(d)


def completed_years(start: Column, at: Column) -> Column:
    """Completed years from ``start`` to ``at``, the floor of months-between over 12.

    Months between counts whole months plus the day difference over 31, where
    the day term is 0 when both days are equal or both are month ends. The
    result is computed on integers (months times 31) so no rounding creeps in;
    it is negative when ``start`` is after ``at`` and NULL when either is NULL.
    """
    whole_months = (F.year(at) - F.year(start)) * 12 + (F.month(at) - F.month(start))
    same_day = (F.dayofmonth(at) == F.dayofmonth(start)) | (_is_month_end(at) & _is_month_end(start))
    day_term = F.when(same_day, F.lit(0)).otherwise(F.dayofmonth(at) - F.dayofmonth(start))
    in_31sts = whole_months * 31 + day_term
    return F.floor(in_31sts / F.lit(12 * 31)).cast("int")


def step_months(d: Column, steps: Column) -> Column:
    """``d`` advanced ``steps`` one-month steps, one at a time.

    One step maps a month end to the next month end and otherwise keeps the
    day, clamping to the month end when the day does not exist. A step that
    lands on a month's last day (clamped or not, e.g. 30 May to 30 June)
    makes the date a month end, and it stays one. So the result is the month
    end of the target month when ``d`` is a month end or any month on the way
    has no more days than ``d``'s day, and the same day otherwise. Two years
    show every month length that can clamp a day, so no more are looked at.
    ``steps`` of 0 gives ``d``.
    """
    day = F.dayofmonth(d)
    clamps = F.exists(
        F.sequence(F.lit(1), F.greatest(F.least(steps, F.lit(24)), F.lit(1))),
        lambda m: F.dayofmonth(F.last_day(F.add_months(d, m))) <= day,
    )
    stepped = F.when(_is_month_end(d) | clamps, F.last_day(F.add_months(d, steps))).otherwise(F.add_months(d, steps))
    return F.when(steps <= 0, d).otherwise(stepped)


def report_date(d: Column) -> Column:
    return F.date_format(d, REPORT_DATE)
