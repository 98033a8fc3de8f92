"""Finding personal data by weak supervision, without labelled examples.

Pattern, gazetteer and context labelers vote on proposed spans. Expectation-maximisation estimates from
their agreement how reliable each is, and its soft labels train a logistic span classifier on the votes
and on traits of the span. Both steps need only the count of each combination of votes and traits. Those
come from a fixed, small domain, so the whole corpus trains the model and the counts are bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    Proposal,
    generate_candidate_spans,
    extract_span_features,
    apply_labelers,
)
from tillhouse.llm.regression import fit_logistic, sigmoid

PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
EM_ITERATIONS = 200
# What is presumed of a proposal on which no labeler votes.
BACKGROUND_RATE = 0.2


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


@dataclass(frozen=True)
class SpanClassifier:
    reliabilities: Mapping[str, float]
    bias: float
    vote_weights: Sequence[float]
    trait_weights: Mapping[str, float]

    def probability(self, span: Proposal) -> float:
        by_votes = sum(
            weight * vote
            for weight, vote in zip(self.vote_weights, apply_labelers(span))
        )
        by_traits = sum(
            self.trait_weights.get(trait, 0.0) for trait in extract_span_features(span)
        )
        return float(sigmoid(self.bias + by_votes + by_traits))

    def spans(self, text: str) -> list[Span]:
        """All base spans, and the likely others wherever they overlap no surer span; by kind, then start."""
        rated = [
            Span(*span[:4], self.probability(span))
            for span in generate_candidate_spans(text)
        ]
        accepted, covered = [], bytearray(len(text))
        for span in sorted(
            rated, key=lambda span: (not span.is_base, -span.probability, span.start)
        ):
            if span.is_base or (
                span.probability > 0.5 and not any(covered[span.start : span.end])
            ):
                accepted.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
        return sorted(
            accepted, key=lambda span: (PII_KINDS.index(span.kind), span.start)
        )

    def redact(self, text: str) -> str:
        parts, copied_to = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.end > copied_to:
                parts += [text[copied_to : span.start], f"[{span.kind.upper()}]"]
                copied_to = span.end
        return "".join(parts) + text[copied_to:]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from every proposal in every text. Without any, the classifier is a plain majority vote."""

    def evidence(text: str) -> list[tuple[list[int], list[str]]]:
        return [
            (apply_labelers(span), extract_span_features(span))
            for span in generate_candidate_spans(text)
        ]

    proposals = docs.select(
        F.inline(
            apply_text_udf(
                evidence, "array<struct<votes:array<tinyint>,traits:array<string>>>"
            )
        )
    )
    patterns = sorted(proposals.groupBy("votes", "traits").count().collect())
    votes = np.array([row.votes for row in patterns], float).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in patterns], float)

    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = np.where(
        votes.any(axis=1), sigmoid(votes @ _log_odds(reliabilities)), BACKGROUND_RATE
    )

    traits = sorted({trait for row in patterns for trait in row.traits})
    has_trait = [[trait in row.traits for row in patterns] for trait in traits]
    features = np.column_stack([np.ones(len(votes)), votes, *has_trait])
    prior = np.r_[
        _log_odds(BACKGROUND_RATE), _log_odds(reliabilities), np.zeros(len(traits))
    ]
    bias, *weights = fit_logistic(
        features, soft_labels, counts, penalty=1.0, prior=prior
    ).tolist()
    return SpanClassifier(
        reliabilities={
            labeler.__name__: float(value)
            for labeler, value in zip(LABELERS, reliabilities)
        },
        bias=bias,
        vote_weights=weights[: len(LABELERS)],
        trait_weights=dict(zip(traits, weights[len(LABELERS) :])),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes (Dawid and Skene, 1979), from counted rows of votes.

    A vote that stands alone says nothing about its labeler, so only rows with several votes are used.
    No labeler is taken to be worse than chance.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    cast = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_ITERATIONS):
        personal = sigmoid(votes @ _log_odds(reliabilities))
        right = (counts * personal) @ (votes > 0) + (counts * (1 - personal)) @ (
            votes < 0
        )
        reliabilities = np.clip(
            (right + PRIOR_RELIABILITY * PRIOR_VOTES) / (cast + PRIOR_VOTES), 0.5, 0.99
        )
    return reliabilities


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add to every row the `spans` of its whole text: `kind`, `start`, `end`, `is_base` and `probability`.

    Base spans are always reported: mail addresses, IPv4 addresses, card numbers of 16 to 19 digits that
    pass the Luhn check, and international phone numbers of 8 to 15 digits. The classifier adds the others.
    Offsets count code points, with the end exclusive. A null or empty text has no spans, and repeated rows
    get equal ones. Nothing is shuffled. An input column `spans` is replaced, and an empty table stays empty.
    """
    returns = "array<struct<kind:string,start:long,end:long,is_base:boolean,probability:double>>"
    return docs.withColumn("spans", apply_text_udf(classifier.spans, returns))


def redact_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span of `find_personal_data` by its kind, as in `[EMAIL]`. A null text stays null."""
    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), apply_text_udf(classifier.redact, "string"))
    )


def format_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
