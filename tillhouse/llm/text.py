"""Column expressions for text processing. A word is a run of characters other than spaces, tabs and line breaks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from had has have in is it not of on or that the this to was were will with
    als auch auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sont sur un une
    al con del el es las lo los no para por se son su una y
    """.split())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression referenced in a lambda for every array element, and may inline a
    projected column into the lambda. Binding the value here keeps its evaluation outside the lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null text yields an empty array."""
    # Splitting on a single literal character is about twice as fast as splitting on a regex.
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def split_lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")
