"""Small test corpora. All texts are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ba be bo da di du ka ko lu ma mi no pe ra ri sa su te to vi".split()
COMMON_WORDS = "the of and to a in is that".split()
# Output and intermediate column names used by the operators, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = """
    text_key own_key their_id their_key record kept Kept_ size plan copy copies rank node line lines words count order
    n_words spans grade toxic licenses digest tokens component_id class_id fingerprint bucket score scored verdict
    key a.b c`d
    """.split()


def generate_text(rng: random.Random, n_words: int) -> str:
    def random_word() -> str:
        return (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(random_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to `n_edits` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_near_duplicate_docs(seed: int) -> list[Document]:
    """Generate exact duplicates, near-duplicates on both sides of any threshold, a chain of successive edits and texts with a shared passage."""
    rng = random.Random(seed)
    texts = []
    for length in (6, 12, 30, 45, 70, 110, 160, 400):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 15))
            for _ in range(25)
        ]
    revisions = [generate_text(rng, 100)]
    for _ in range(30):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    shared_passage = generate_text(rng, 60)
    texts += revisions + [
        f"{shared_passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def edge_case_documents() -> list[Document]:
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    null_id_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "ONE"),
        (6, "Éa 😀 b\u00a0c\u2028d\x1ce\x00f"),
        (7, "éa 😀 b\u00a0c\u2028d\x1ce\x00f"),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, generate_text(rng, 40)),
        (None, null_id_text),
        (None, generate_text(rng, 40)),
        (None, None),
        (9, null_id_text),
        (-(2**63), long_text),
        (2**63 - 1, apply_random_edits(rng, long_text, 50)),
        (10, "x" * 200_000 + " " * 100_000 + "1" * 100_000),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], column_names: str = "doc_id text"
) -> DataFrame:
    """Create a DataFrame with a bigint ID column followed by string columns."""
    schema = pa.schema(
        [
            (name, pa.string() if index else pa.int64())
            for index, name in enumerate(column_names.split())
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
