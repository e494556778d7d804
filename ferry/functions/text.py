"""Normalising free-typed codes and labels, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_upper(c: Column | str) -> Column:
    """Trim blanks and upper-case a code such as a currency (' eur' -> 'EUR').
    NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def label_lower(c: Column | str) -> Column:
    """Trim blanks and lower-case a label such as a status ('ACTIVE ' -> 'active').
    NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def month_start(ts: Column | str) -> Column:
    """The first day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def cents(c: Column | str) -> Column:
    """The whole cents of an amount, as a long. NaN and amounts from ten billion up
    count 0 here and entirely as :func:`beyond_cents`."""
    amount = _col(c)
    return F.when(F.abs(amount) < 1e10, F.round(amount * 100).cast("long")).when(amount.isNotNull(), F.lit(0))


def beyond_cents(c: Column | str) -> Column:
    """What :func:`cents` leaves of an amount: fractions of a cent, or all of it.
    Exactly 0 for ordinary two-decimal amounts."""
    return _col(c) - cents(c) / 100.0


def exact_sum(c: Column | str) -> Column:
    """Sum of amounts as a double. Whole cents are summed exactly as longs, so the
    total of two-decimal amounts is the same whatever order or partitioning the
    rows come in; anything finer or larger is added without rounding. NULL when
    there is no non-NULL amount."""
    return F.sum(cents(c)) / 100.0 + F.sum(beyond_cents(c))
