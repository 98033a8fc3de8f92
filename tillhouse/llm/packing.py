"""Length-bucketed batching of documents, with bucket boundaries chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.corpus import DOCUMENT_KEY, text_key
from tillhouse.llm.scratch import materialize_to_scratch
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.ordering import number_rows

COPIES_PER_BLOCK = 4096


def pack_by_length(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to batches and return the layout, with one row per sequence.

    A sequence is `n_tokens` tokens of a document (`doc_id`, `text_key`), starting at `token_start`. Documents
    longer than `max_length` are split into multiple sequences rather than truncated. Each sequence is padded
    to the `padded_length` of its `bucket` and occupies one `slot` in batch `batch_id`. Sequences are shuffled
    within each bucket, and every batch except a bucket's last holds as many as fit in `batch_tokens`.

    Duplicate rows are all packed, distinguished by `copy` and shuffled independently. A null or empty text
    produces one row with 0 tokens and no bucket or batch. Ids may be null, other input columns are ignored,
    and empty input produces an empty layout.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to batch_tokens, and n_buckets at least 1"
        )
    length = apply_text_udf(lambda text: len(tokenizer.encode(text)), "long").alias(
        "length"
    )
    sequences = materialize_to_scratch(
        _split_into_sequences(
            _number_duplicate_rows(docs.select("doc_id", text_key(), length)),
            max_length,
        )
    )
    non_empty = sequences.filter(F.col("n_tokens") > 0)

    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    limits = find_optimal_bucket_limits(histogram, n_buckets)
    bucket = F.size(
        F.filter(_long_array_literal(limits), lambda limit: limit < F.col("n_tokens"))
    )
    sequence_key = [*DOCUMENT_KEY, "copy", "token_start"]
    bucketed = non_empty.withColumns(
        {"bucket": bucket, "draw": F.xxhash64(F.lit(seed), *sequence_key)}
    )
    numbered = number_rows(bucketed, ["bucket", "draw", *sequence_key], "place").rows

    batched = numbered.withColumns(
        _batch_columns(histogram, limits, batch_tokens)
    ).drop("draw", "place")
    return batched.unionByName(
        sequences.filter(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def with_token_ids(
    layout: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return the non-empty sequences in a layout of `docs`, each with its padded `token_ids`."""
    texts = docs.select("text").distinct()
    encoded = texts.select(
        text_key(), apply_text_udf(tokenizer.encode, "array<int>").alias("token_ids")
    )
    token_ids = F.slice(
        "token_ids",
        (F.col("token_start") + 1).cast("int"),
        F.col("n_tokens").cast("int"),
    )
    padding = F.array_repeat(
        F.lit(tokenizer.padding_id),
        (F.col("padded_length") - F.col("n_tokens")).cast("int"),
    )
    batched = layout.filter(F.col("n_tokens") > 0)
    return batched.join(prepare_for_skew_join(encoded), "text_key").withColumn(
        "token_ids", F.concat(token_ids, padding)
    )


def find_optimal_bucket_limits(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return the upper bounds of at most `n_buckets` buckets that minimize padding for a length histogram."""
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[k, j] is the minimum padded size of the j shortest lengths in k buckets; the last starts at start[k, j].
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        start[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    limits, end = [], len(lengths)
    for k in range(n_buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = start[k, end]
    return limits[::-1]


def _number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Number duplicate rows from 0. Rows are counted, then regenerated in blocks so no task holds every copy."""
    last_copy = F.col("count") - 1
    block_starts = F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_BLOCK))
    blocks = prepare_for_skew_join(
        df.groupBy(*df.columns).count().withColumn("first", F.explode(block_starts))
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + COPIES_PER_BLOCK - 1, last_copy)
    )
    return blocks.select(*df.columns, F.explode(copy_indices).alias("copy"))


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = doc_lengths.withColumn("token_start", F.explode(starts))
    n_tokens = F.least(F.col("length") - F.col("token_start"), F.lit(max_length))
    return sequences.withColumn("n_tokens", n_tokens).drop("length")


def _batch_columns(
    histogram: Mapping[int, int], limits: list[int], batch_tokens: int
) -> dict[str, Column]:
    """Map a sequence's global row number (`place`) to its batch and slot, using bucket offsets from the histogram."""
    row_offsets, batch_offsets = [1], [0]
    batch_sizes = [batch_tokens // limit for limit in limits]
    for lower, upper, batch_size in zip([0, *limits], limits, batch_sizes):
        n_sequences = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        row_offsets.append(row_offsets[-1] + n_sequences)
        batch_offsets.append(
            batch_offsets[-1] + (n_sequences + batch_size - 1) // batch_size
        )

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.get(_long_array_literal(values), "bucket")

    index_in_bucket = F.col("place") - lookup_by_bucket(row_offsets)
    return {
        "padded_length": lookup_by_bucket(limits),
        "batch_id": lookup_by_bucket(batch_offsets)
        + F.call_function("div", index_in_bucket, lookup_by_bucket(batch_sizes)),
        "slot": index_in_bucket % lookup_by_bucket(batch_sizes),
    }


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<long>")
