"""Tests for URL classification. The URLs are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import SYLLABLES, create_docs_df, with_conflicting_columns
from tests.support import collect_row_counts, collect_rows
from tillhouse.llm.jobs import URL_RULES
from tillhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_PARSE_CASES = {
    "https://WWW.Example.NET/en/a?b=/c#d": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "x://net/\n😀": ("net", "/\n😀", "net/", BLOCK),
    "http://m.example.com/de/#x": ("m.example.com", "/de/", "example.com/de/", BLOCK),
    "://É.org/fr/://a.net/": ("É.org", "/fr/://a.net/", "org/fr/", ALLOW),
    "http://a.net/" + "é" * 100_000: ("a.net", "/" + "é" * 100_000, "net/", BLOCK),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://planet/": ("planet", "/", None, None),
    "example.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(
        with_conflicting_columns(
            create_docs_df(
                spark, [(None, url) for url in URL_PARSE_CASES] * 2, "page_id url"
            )
        ),
        URL_RULES,
    )
    rule_matches_df = classified_df.selectExpr(
        "url", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert collect_row_counts(rule_matches_df) == {
        (url, *expected): 2 for url, expected in URL_PARSE_CASES.items()
    }
    assert set(collect_rows(classified_df, "verdict")) == {(ALLOW,), (BLOCK,)}


def ngram_transitions(url, order=4):
    padded = "\x02" * order + re.sub("[0-9]", "0", url.lower()) + "\x03"
    return [
        ([padded[end - size : end] for size in range(order + 1)], padded[end])
        for end in range(order, len(padded))
    ]


def fit_reference_model(urls):
    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        transition for url in urls for transition in ngram_transitions(url)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1

    def log_probability(contexts, symbol):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return lambda url: sum(
        log_probability(*transition) for transition in ngram_transitions(url)
    ) / len(ngram_transitions(url))


def test_models_generalise_rules_to_unseen_hosts(spark):
    rng = random.Random(8)

    def generate_urls(host, tokens, count):
        return {
            f"https://{host}.example/{'-'.join(rng.choices(tokens, k=rng.randint(5, 12)))}"
            for _ in range(count)
        }

    spam_tokens = ["WIN", "xxx", "casino777", "free$"]
    allowed_urls = generate_urls("aa", SYLLABLES, 600)
    blocked_urls = generate_urls("bb", spam_tokens, 60)
    expected_verdicts = dict.fromkeys(
        generate_urls("cc", SYLLABLES, 40), ALLOW
    ) | dict.fromkeys(generate_urls("cc", spam_tokens, 40), BLOCK)
    rules = [UrlRule(ALLOW, "aa.example", "/"), UrlRule(BLOCK, "bb.example", "/")]

    unmatched_df = classify_urls(
        create_docs_df(
            spark,
            enumerate([*allowed_urls, *blocked_urls, *expected_verdicts]),
            "page_id url",
        ),
        rules,
    ).filter("rule IS NULL")

    assert dict(collect_rows(unmatched_df, "url", "verdict")) == expected_verdicts
    allow_model = fit_reference_model(allowed_urls)
    block_model = fit_reference_model(blocked_urls)
    assert dict(collect_rows(unmatched_df, "url", "score")) == pytest.approx(
        {url: block_model(url) - allow_model(url) for url in expected_verdicts}
    )


def test_allows_all_urls_without_training_examples(spark):
    classified_df = classify_urls(
        create_docs_df(spark, [(1, "http://a.example/")], "page_id url"), []
    )
    assert collect_rows(classified_df, "verdict", "block_probability") == [(ALLOW, 0.5)]
