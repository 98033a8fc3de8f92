"""Filter URLs by rules, falling back to two character-level language models when no rule matches.

One Markov model is trained on the URLs the rules allow and another on those they block. Both interpolate
all context lengths up to `order` with Witten-Bell smoothing, so each character is predicted from as much
history as the counts support. A URL's score is its per-character log-likelihood ratio, which Platt scaling
on held-out URLs converts to a probability. The counts are exact and stay in Spark tables.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import unique_column_name
from tillhouse.llm.regression import fit_logistic
from tillhouse.llm.scratch import Store, scratch_tables, materialize_to_scratch
from tillhouse.llm.text import null_to_empty
from tillhouse.operators.joins import broadcast_if_small, prepare_for_skew_join

ALLOW, BLOCK = "allow", "block"
START, END = "\x02", "\x03"
ALPHABET_SIZE = 256
HOLDOUT_MODULUS = 5
SCORE_DIGITS = 2
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`. The longest match takes precedence."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule` and a `verdict`.

    A matching rule determines the verdict. Otherwise it is `block` if `block_probability` exceeds
    `block_threshold`. That probability is the calibrated `score`, which is positive when the URL is more
    likely under the blocked-URL model. Calibration weights both classes equally, since the rules say
    nothing about the class balance among unmatched URLs.

    A null URL, or one without `://`, has an empty host and path and is classified by the models. The
    probability is 0.5 unless the holdout set contains both classes. Duplicate URLs count once in training
    and get identical results. Existing columns with these names are overwritten, and empty input produces
    empty output.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        labeled_urls = _apply_rules(
            pages.select(null_to_empty("url").alias("url")).distinct(), rules
        )
        is_held_out = F.isnotnull("verdict") & (
            F.pmod(F.xxhash64("url"), F.lit(HOLDOUT_MODULUS)) == 0
        )
        extra_columns = {"held_out": is_held_out, "id": F.monotonically_increasing_id()}
        urls = materialize(
            labeled_urls.select("url", "verdict").withColumns(extra_columns)
        )
        scores = materialize_to_scratch(
            urls.join(_score_urls(urls, order, materialize), "id")
        )
    intercept, slope = _calibrate(scores.filter("held_out"))

    temp_col = unique_column_name(pages, "scored")
    score_lookup = scores.select(F.struct("url", "score").alias(temp_col))
    scored = pages.join(
        score_lookup, null_to_empty("url") == F.col(temp_col)["url"]
    ).withColumn("score", F.col(temp_col)["score"])
    probability = 1 / (1 + F.exp(-intercept - slope * F.col("score")))
    verdict = F.coalesce(
        "verdict", F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return _apply_rules(scored.drop(temp_col), rules).withColumns(
        {"block_probability": probability, "verdict": verdict}
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))

    def matches(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    null_string = F.lit(None).cast("string")
    rule_name = F.coalesce(
        *[F.when(matches(rule), rule.name) for rule in sorted_rules], null_string
    )
    verdict = F.coalesce(
        *[F.when(matches(rule), rule.verdict) for rule in sorted_rules], null_string
    )
    return pages.withColumns({"host": lowercase_host, "path": path}).withColumns(
        {"rule": rule_name, "verdict": verdict}
    )


def _score_urls(urls: DataFrame, order: int, materialize: Store) -> DataFrame:
    """Score each distinct n-gram once, then average the n-gram scores for each URL."""
    ngrams = urls.withColumn("gram", F.explode(_char_ngrams(F.col("url"), order))).drop(
        "url"
    )
    count_exprs = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    ngram_counts = materialize(ngrams.groupBy("held_out", "gram").agg(*count_exprs))
    log_ratios = materialize(
        _compute_log_ratios(
            ngram_counts, materialize(_count_transitions(ngram_counts, order)), order
        )
    )
    scored_ngrams = ngrams.join(
        broadcast_if_small(log_ratios, log_ratios.count()), ["held_out", "gram"]
    )
    return scored_ngrams.groupBy("id").agg(F.avg("log_ratio").alias("score"))


def _char_ngrams(url: Column, order: int) -> Column:
    """Return the URL's padded character n-grams of length `order` + 1, with case and digits normalized."""
    padded = F.concat(
        F.lit(START * order), F.regexp_replace(F.lower(url), "[0-9]", "0"), F.lit(END)
    )
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _with_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Pair each n-gram's last `symbol` with every suffix of its history as `context`, from length 0 to `order`."""
    contexts = F.array(
        *[
            F.substring("gram", order - length + 1, length)
            for length in range(order + 1)
        ]
    )
    return ngrams.withColumn("symbol", F.substring("gram", order + 1, 1)).withColumn(
        "context", F.explode(contexts)
    )


def _count_transitions(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Count transitions for two model pairs: one excludes held-out URLs to score them, the other uses all labeled URLs."""
    model_keys = F.when(F.col("held_out"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    transitions = _with_contexts(
        ngram_counts.filter(F.col(ALLOW) + F.col(BLOCK) > 0), order
    )
    sum_exprs = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    return (
        transitions.withColumn("held_out", F.explode(model_keys))
        .groupBy("held_out", "context", "symbol")
        .agg(*sum_exprs)
    )


def _compute_log_ratios(
    ngram_counts: DataFrame, transitions: DataFrame, order: int
) -> DataFrame:
    context_stats = transitions.groupBy("held_out", "context").agg(
        *[F.sum(verdict).alias(f"{verdict}_total") for verdict in (ALLOW, BLOCK)],
        *[
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_symbols")
            for verdict in (ALLOW, BLOCK)
        ],
    )
    ngram_contexts = _with_contexts(ngram_counts.select("held_out", "gram"), order)
    with_stats = ngram_contexts.join(
        prepare_for_skew_join(context_stats), ["held_out", "context"], "left"
    )
    steps = with_stats.join(transitions, ["held_out", "context", "symbol"], "left")
    step = F.struct(
        F.length("context").alias("length"), ALLOW, BLOCK, *context_stats.columns[2:]
    )
    backoff_chains = steps.groupBy("held_out", "gram").agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )
    return backoff_chains.select(
        "held_out",
        "gram",
        F.log(_witten_bell_probability(BLOCK) / _witten_bell_probability(ALLOW)).alias(
            "log_ratio"
        ),
    )


def _witten_bell_probability(verdict: str) -> Column:
    """Interpolate each context with the next shorter one, weighted by the number of distinct symbols that follow it."""

    def interpolate(lower_order_prob: Column, step: Column) -> Column:
        count = F.coalesce(step[verdict], F.lit(0))
        total = step[f"{verdict}_total"]
        n_symbols = step[f"{verdict}_symbols"]
        return F.when(
            total > 0, (count + n_symbols * lower_order_prob) / (total + n_symbols)
        ).otherwise(lower_order_prob)

    return F.aggregate("steps", F.lit(1 / ALPHABET_SIZE), interpolate)


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of the scores. Smoothing bounds the score range, so the histogram stays small."""
    bins = (
        held_out.groupBy(F.round("score", SCORE_DIGITS), F.col("verdict") == BLOCK)
        .count()
        .collect()
    )
    scores, is_blocked, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    n_blocked = counts @ is_blocked
    n_allowed = counts @ (1 - is_blocked)
    if not n_blocked or not n_allowed:
        return 0.0, 0.0
    targets = np.where(
        is_blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
    )
    balanced_weights = (
        counts * counts.sum() / 2 / np.where(is_blocked, n_blocked, n_allowed)
    )
    intercept, slope = fit_logistic(
        np.column_stack([np.ones_like(scores), scores]),
        targets,
        balanced_weights,
        penalty=1e-3,
    )
    return float(intercept), float(slope)
