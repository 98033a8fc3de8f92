"""Rule-based quality filtering, with the thresholds compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import with_struct_fields
from tillhouse.llm.text import (
    STOP_WORDS,
    has_word,
    let,
    split_lines,
    null_to_empty,
    split_words,
)

NGRAM_SIZE = 5
SYMBOL_PATTERN = "[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count computed by `assess_quality`, or on its ratio to the count named by `per`.

    Texts with fewer than `from_words` words always pass, since their ratios are too noisy. Ratios with a
    zero denominator also pass.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")
    from_words: int = 0

    def is_broken(self, stats: Column) -> Column:
        value = (
            F.try_divide(stats[self.count], stats[self.per])
            if self.per
            else stats[self.count]
        )
        return (stats["n_words"] >= self.from_words) & ~value.between(
            self.at_least, self.at_most
        )


DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=10),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", at_most=0.5),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.05, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("line_length", "n_words", "n_lines", at_least=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, `broken_rules` (the names of violated rules) and `kept` (true if there are none).

    The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_stop_words`, `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` (words covered by a 5-gram that occurs more than once).

    Each row is evaluated independently on its full text, so duplicate rows get identical results and no
    shuffle is required. A null text is treated as empty, with all counts 0. Existing columns with the output
    names are overwritten, and empty input produces empty output.
    """
    return with_struct_fields(docs, _build_assessment(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    return docs.filter(_build_assessment(rules, stop_words)["kept"])


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(stats: Column) -> Column:
        rule_checks = [F.when(rule.is_broken(stats), rule.name) for rule in rules]
        violations = F.array_compact(F.array(*rule_checks).cast("array<string>"))
        return stats.withField("broken_rules", violations).withField(
            "kept", F.size(violations) == 0
        )

    return let(_compute_text_stats(null_to_empty("text"), stop_words), apply_rules)


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
            "n_capitals": _count_matching_chars(text, UPPERCASE_PATTERN),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _may_have_repeated_ngrams(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in stats.items()]
        )

    return let(
        split_words(text),
        lambda words: let(
            F.filter(split_lines(text), has_word),
            lambda lines: build_stats(words, lines),
        ),
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _ngram_starts(words: Column) -> Column:
    return F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE)


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [F.get(words, start + offset) for offset in range(NGRAM_SIZE)]


def _may_have_repeated_ngrams(words: Column) -> Column:
    """Check for duplicate n-gram hashes. Most texts have none and can skip the sort."""
    hashes = F.transform(
        _ngram_starts(words), lambda start: F.xxhash64(*_ngram_at(words, start))
    )
    return (F.size(words) > NGRAM_SIZE) & (
        F.size(F.array_distinct(hashes)) <= F.size(words) - NGRAM_SIZE
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n) even if all repeat."""

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_ngram_at(words, start)).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def equals_neighbor(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, index - 1)["words"], F.get(ngrams, index + 1)["words"]
            )

        return F.filter(ngrams, equals_neighbor)["start"]

    starts = let(
        F.sort_array(F.transform(_ngram_starts(words), build_ngram)),
        find_repeated_starts,
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    starts, lambda start: F.sequence(start, start + NGRAM_SIZE - 1)
                )
            )
        )
    )
