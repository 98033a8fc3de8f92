"""Strict parsers for manually entered text. Spark's built-in casts accept padding, suffixes and partial dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PADDED_NUMBER_PATTERN = (
    " *+[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+"
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike a `$` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in exactly the format yyyy-MM-dd; return null otherwise."""
    return F.when(is_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; return null otherwise."""
    number = F.when(is_full_match(text, PADDED_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
