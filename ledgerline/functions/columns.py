"""Cleaning and calendar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

UNCLASSIFIED = "Unclassified"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only space characters (a tab is not blank)."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def has_key(c: str | Column) -> Column:
    """A usable key: the negation of :func:`is_blank`, never NULL itself."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def impute_blank(c: str | Column, default: str = UNCLASSIFIED) -> Column:
    """Trim spaces at both ends; NULL or empty becomes ``default``. Case is kept."""
    return F.coalesce(F.nullif(F.trim(col(c)), F.lit("")), F.lit(default))


def parse_iso_date(c: str | Column) -> Column:
    """The date written as exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def inflow(amount: str | Column) -> Column:
    """The positive part of a signed amount (credits are positive)."""
    a = col(amount)
    return F.when(a > 0, a).otherwise(F.lit(0).cast(MONEY))


def outflow(amount: str | Column) -> Column:
    """The negated negative part of a signed amount, as a positive number."""
    a = col(amount)
    return F.when(a < 0, -a).otherwise(F.lit(0).cast(MONEY))


def year_month(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def date_key(d: str | Column) -> Column:
    """``yyyyMMdd`` as an integer key."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0, for calendar-month range windows."""
    d = col(d)
    return F.year(d) * 12 + F.month(d) - 1


def parse_month(ym: str) -> tuple[int, int]:
    """``'2024-07'`` -> ``(2024, 7)``."""
    year, month = ym.split("-")
    return int(year), int(month)
