"""All names, numbers, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, collect_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.jobs import personal_data
from tillhouse.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    fit_span_classifier,
    redact_pii,
)
from tillhouse.llm.pii_labelers import generate_candidate_spans

PII_EXAMPLES = [
    ("email", "😀 write to {}", "jo.doe@mail.example.com"),
    ("email", "contact {}", "jo.doe [at] example [dot] org"),
    ("ip", "version {}", "10.1.2.3"),
    ("card", "amex card {}", "3782 822463 10005"),
    ("phone", "please call {}", "(212) 555-0134"),
    ("iban", "my IBAN is {}", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "SSN: {}", "900-12-3456"),
    ("secret", "password={}", "made4test0nly"),
    ("name", "signed {}", "Maria Schmidt"),
    ("address", "they live at {}", "12 Example Street"),
]
NON_PII_EXAMPLES = [
    "invoice 4111 1111 1111 1112",
    "ISBN 978-3-16-148410-0",
    "commit 3b7ad948c98a546bc2",
    "on 2024-01-15",
    "the General Public License",
    "release 999.1.2.3",
    "in New York",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + position % 2))))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"aé@@...+- (_\n01",
                "255",
                "256",
                "b.c",
                "a@b.c",
                "1.2.3",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments * 3)
    assert sorted(
        span[:3] for span in generate_candidate_spans(text) if span.is_base
    ) == sorted(reference_base_spans(text))


def test_recovers_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6, 0.52])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 5)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.7)
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.02)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(6)
    phrases = [
        template.format(value) for _, template, value in PII_EXAMPLES
    ] + NON_PII_EXAMPLES
    texts = [
        f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}"
        for phrase in phrases * 20
    ]
    return fit_span_classifier(
        create_docs_df(spark, [*enumerate(texts), *edge_case_documents()])
    )


def test_classifier_detects_pii_spans_without_false_positives(spark, classifier):
    held_out_examples = [
        ("phone", "mobile: {}", "415-555-0199"),
        ("name", "Dear {}", "John Miller"),
    ]
    expected = {
        template.format(value): [(kind, value)]
        for kind, template, value in PII_EXAMPLES + held_out_examples
    }
    docs = [
        *enumerate([*expected, *NON_PII_EXAMPLES, "order 123-456-7890 from San Diego"]),
        *edge_case_documents(),
    ]
    result_rows = detect_pii(
        with_conflicting_columns(create_docs_df(spark, docs)), classifier
    ).collect()

    assert len(result_rows) == len(docs)
    for row in result_rows:
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.spans
        ] == expected.get(row.text, [])


def test_redaction_covers_overlapping_spans(spark, classifier):
    docs = create_docs_df(
        spark, enumerate(["Ask jo@10.0.0.1 or +1 212 555 0134.", None, ""])
    )
    assert collect_rows(redact_pii(docs, classifier), "text") == [
        ("Ask [EMAIL] or [PHONE].",),
        (None,),
        ("",),
    ]


def test_report_contains_base_span_counts_and_digest(spark, generated_dir):
    def summarize_spans(text):
        spans = reference_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in BASE_PII_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    docs = read_table(spark, generated_dir, "documents")
    report_df = personal_data(spark, generated_dir)
    expected = Counter(
        (doc_id, *summarize_spans(text))
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    )
    assert collect_row_counts(report_df.drop("spans", "n_added")) == expected
    assert (
        report_df.join(docs, "doc_id")
        .filter("(n_added > 0) != (text RLIKE 'AKIA|password=|token = ')")
        .isEmpty()
    )
