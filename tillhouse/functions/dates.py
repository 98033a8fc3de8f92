"""Column expressions for date keys, date parts and period labels."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, SATURDAY = 1, 7


def date_parts(column: str) -> dict[str, Column]:
    """Return expressions for the year, month, day and `date_key` (the date as a yyyymmdd integer)."""
    return {
        "date_key": F.expr(
            f"year({column}) * 10000 + month({column}) * 100 + day({column})"
        ),
        "year": F.year(column),
        "month": F.month(column),
        "day": F.dayofmonth(column),
    }


def is_weekend(date_col: Column | str) -> Column:
    return F.dayofweek(date_col).isin(SUNDAY, SATURDAY)


def year_label(year: Column | str) -> Column:
    return F.format_string("%04d", year)


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    return F.format_string("%04d-Q%d", year, quarter)


def month_label(year: Column, month: Column) -> Column:
    """Format as 'YYYY-MM'. Uses `lpad` because this runs on every row of large tables and `format_string` is slow."""
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def period_label(year: str, *month_and_day: str) -> Column:
    """Format as 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD', depending on how many columns are given."""
    padded_parts = [
        F.lpad(F.col(column).cast("string"), 2, "0") for column in month_and_day
    ]
    return F.concat_ws("-", F.lpad(F.col(year).cast("string"), 4, "0"), *padded_parts)


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since the start of year 0, for month arithmetic and ranges."""
    return year * 12 + month - 1


def month_number_parts(month_no: Column) -> dict[str, Column]:
    """Decode a `month_number` value into its year and month."""
    return {
        "year": F.floor(month_no / 12).cast("int"),
        "month": (F.pmod(month_no, F.lit(12)) + 1).cast("int"),
    }


def timestamp_ntz_literal(timestamp: datetime.date | None = None) -> Column:
    """Return a `timestamp_ntz` literal, unaffected by time zone conversion. Defaults to the current local time."""
    return F.lit((timestamp or datetime.datetime.now()).isoformat()).cast(
        "timestamp_ntz"
    )
