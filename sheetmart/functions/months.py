"""Column expressions for months, which are stored as ``YYYY-MM`` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, format_string, lit, substring, year


def is_period_shaped(header: Column, is_date: Column) -> Column:
    """Check whether a header is a date cell or is formatted like a month, even an invalid one."""
    return is_date | header.rlike(r"\A[0-9]{4}[-/][0-9]{2}\z")


def is_month_header(header: Column, is_date: Column) -> Column:
    """Check whether a header is a date cell or exactly a valid ``YYYY-MM`` or ``YYYY/MM`` month."""
    return is_date | header.rlike(r"\A[0-9]{4}[-/](0[1-9]|1[0-2])\z")


def header_month(header: Column | str) -> Column:
    """Normalize a month header to ``YYYY-MM``."""
    return concat(substring(header, 1, 4), lit("-"), substring(header, 6, 2))


def year_of(month: Column | str) -> Column:
    return substring(month, 1, 4).cast("int")


def month_of_year(month: Column | str) -> Column:
    return substring(month, 6, 2).cast("int")


def to_month_index(month: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year_of(month) * 12 + month_of_year(month) - 1


def from_month_index(month_index: Column) -> Column:
    """Format a month index as ``YYYY-MM``. Inverse of ``to_month_index``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def is_overdue(reported_at: Column | str, month: Column | str) -> Column:
    """Check whether a report missed its deadline, the end of the month following ``month``."""
    return (
        year(reported_at) * 12 + F.month(reported_at) - 1 >= to_month_index(month) + 2
    )
