"""Reporting weeks and date filters."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str = "period_start") -> Column:
    """Return the Saturday on or before ``day``. Reporting weeks run from Saturday to Friday."""
    return F.date_sub(day, F.dayofweek(day) % 7)


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports sentinel dates such as 0001-01-01."""
    return F.expr(f"DATE '{day.isoformat()}'")


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Build a date filter that supports partition pruning. None in ``dates`` matches null."""
    dates = set(dates)
    predicate = F.col(column).isin(
        [date_literal(day) for day in sorted(dates - {None})]
    )
    return predicate | F.col(column).isNull() if None in dates else predicate
