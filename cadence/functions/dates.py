"""Release dates and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_partial_date(text: Column | str) -> Column:
    """``YYYY`` -> ``YYYY-01-01``, ``YYYY-MM`` -> ``YYYY-MM-01``, others unchanged."""
    c = F.col(text) if isinstance(text, str) else text
    return (F.when(F.length(c) == 4, F.concat(c, F.lit("-01-01")))
            .when(F.length(c) == 7, F.concat(c, F.lit("-01")))
            .otherwise(c))


def parse_date_strict(text: Column | str) -> Column:
    """Read ``YYYY-MM-DD`` as a date; any other non-null text fails the job.

    The form is checked first, because a cast also takes years alone, longer
    years and dates with more text behind them.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable date: "), c)).cast("date")
                  ).otherwise(parsed)


def date_key(d: Column | str) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_parts(d: Column | str) -> list[Column]:
    """Year, month, day, weekday (Sunday 0), day of year, ISO week and quarter."""
    c = F.col(d) if isinstance(d, str) else d
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        (F.dayofweek(c) - 1).alias("day_of_week"),
        F.dayofyear(c).alias("day_of_year"),
        F.weekofyear(c).alias("week_of_year"),
        F.quarter(c).alias("quarter"),
    ]
