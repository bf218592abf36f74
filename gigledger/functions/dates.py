"""Date expressions shared by the trailing-period reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_col(as_of=None) -> Column:
    """The report date as a Column: a given date or ISO text, else today.

    Today is the session's current date; Catalyst folds it to a literal once
    per query, so every task sees the same day.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, _dt.date):
        return F.lit(as_of)
    return F.to_date(F.lit(str(as_of)))


def months_before(day: Column, months: int | Column) -> Column:
    """``day`` minus whole calendar months.

    A day missing in the target month becomes that month's last day
    (2024-02-29 minus 12 months is 2023-02-28; 2024-03-31 minus 1 is 2024-02-29).
    """
    m = months if isinstance(months, Column) else F.lit(int(months))
    return F.add_months(day, -m)


def cutoff(as_of=None, months: int = 12) -> Column:
    """First payment date a trailing-period report counts."""
    return months_before(as_of_col(as_of), months)


def last_counted_day(paid: Column, months: int, last: Column) -> Column:
    """The last report day, at most ``last``, whose trailing window holds a payment dated ``paid``.

    A report for day d counts payments dated on or after ``months_before(d, months)``,
    which rises with d, so each payment counts for every day up to one last day.
    That day is ``paid`` plus ``months`` months, moved on by up to three days when
    later days clip back onto ``paid`` (2023-02-28 counts for one-month reports up
    to 2023-03-31).  Payments still counted on ``last`` get ``last`` itself.
    """
    base = F.add_months(paid, months)
    clipped = [F.when(months_before(F.date_add(base, k), months) <= paid, 1).otherwise(0) for k in (1, 2, 3)]
    return F.when(paid >= months_before(last, months), last).otherwise(
        F.date_add(base, clipped[0] + clipped[1] + clipped[2]))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def month_start(day: Column) -> Column:
    """First day of the month of a date (null stays null)."""
    return F.trunc(day, "month")
