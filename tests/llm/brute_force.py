"""Brute-force reference implementations of the operators, based on all-pairs comparison."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_jaccard_similar(left: set, right: set, threshold_percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def expected_component_ids(
    doc_ids: Sequence[int | None], shingle_sets: Sequence[set]
) -> list[int | None]:
    labels = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        if labels[i] != labels[j] and is_jaccard_similar(
            shingle_sets[i], shingle_sets[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, doc_id) for label, doc_id in zip(labels, doc_ids) if doc_id is not None
    ]
    return [
        min(
            (doc_id for label, doc_id in labeled_ids if label == component),
            default=None,
        )
        for component in labels
    ]
