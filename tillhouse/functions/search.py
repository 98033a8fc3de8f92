"""Optional text filters. An empty search term matches every row, and search terms are never parsed as SQL."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD_TO_REGEX = {"_": ".", "%": ".*"}


def equals(column: str, value: str) -> Column:
    """Match the exact value, including case and whitespace."""
    return F.col(column) == value if value else F.lit(True)


def contains_pattern(column: str, pattern: str) -> Column:
    """Match a substring case-insensitively, with LIKE wildcards: `_` for one character and `%` for zero or more.

    Uses a regex to compare character by character, because lowercasing a string can change its length and word-final letters.
    """
    expression = "".join(
        WILDCARD_TO_REGEX.get(char) or re.escape(char)
        for char in re.sub("%+", "%", pattern).strip("%")
    )
    return F.col(column).rlike("(?isu)" + expression) if pattern else F.lit(True)


def contains_regex(column: str, expression: str) -> Column:
    """Search for a Java regular expression with Unicode-aware case-insensitive matching."""
    return F.col(column).rlike("(?iu)" + expression) if expression else F.lit(True)


def contains_text(column: str, text: str) -> Column:
    """Match a literal substring case-insensitively, without wildcards."""
    return F.lower(column).contains(F.lower(F.lit(text))) if text else F.lit(True)
