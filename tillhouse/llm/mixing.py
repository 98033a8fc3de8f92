"""Weighted source mixing by hash-based sampling, with thresholds computed from histograms instead of a sort.

Every document gets a deterministic sampling hash (its `draw`). A source contributes full epochs of all its
documents, plus one extra copy of those whose hash is below its threshold. The threshold is found by radix
selection: word counts are summed by source and hash bucket, and only the bucket that exhausts the budget
is subdivided. A smaller budget uses a lower threshold on the same hashes, so its mix is a subset of any
larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import unique_column_name
from tillhouse.llm.scratch import scratch_tables, materialize_to_scratch
from tillhouse.llm.text import has_word, split_words
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import number_rows

BUCKET_BITS = 12
REFINEMENT_LEVELS = 3


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and budgets for a source mix.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that
    is assigned cyclically to the sources in code point order, nulls last. `budget` is the size of the mix
    as a fraction of the total word count, and `nested_budgets` are additional fractions to plan in the same
    passes, e.g. for trial runs. Each source is capped at `max_epochs` epochs; any shortfall is redistributed
    among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    nested_budgets: Sequence[float] = ()
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Annotate each row with its contribution to the mix.

    Adds `size` (word count), the source's `source_size` and `target`, the number of `copies`, `taken`
    (words sampled), and `nested_copies` (one count per nested budget). A source deviates from its target
    by at most half the words at its boundary hash value, which covers one document unless rows are duplicated.

    Null is treated as a separate source, and texts without words are never sampled. Rows with the same id
    and text share a hash, are each counted, and are sampled together. Results are independent of row order
    and partitioning. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    plan_col = unique_column_name(docs, "plan")
    plan = F.col(plan_col)
    copies = _copies_per_budget(plan, config)
    columns = {
        "size": _word_count(),
        "source_size": plan["source_size"],
        "target": plan["cuts"][0]["target"],
        "copies": copies[0],
        "nested_copies": F.slice(copies, 2, len(config.nested_budgets)),
    }
    planned = (
        _with_sampling_plan(docs, config, plan_col).withColumns(columns).drop(plan_col)
    )
    return planned.withColumn("taken", F.col("size") * F.col("copies"))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled mix, with each row unchanged and repeated according to its `copies` in `plan_mix`."""
    plan_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    repeats = F.array_repeat(
        F.lit(0), _copies_per_budget(F.col(plan_col), config)[0].cast("int")
    )
    return (
        _with_sampling_plan(docs, config, plan_col)
        .withColumn(copy_col, F.explode(repeats))
        .drop(plan_col, copy_col)
    )


def _word_count() -> Column:
    return F.size(split_words("text")).cast("long")


def _draw(config: MixConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"),
        64 - REFINEMENT_LEVELS * BUCKET_BITS,
    )


def _copies_per_budget(plan: Column, config: MixConfig) -> Column:
    def count_copies(cutoff: Column) -> Column:
        copies = cutoff["epochs"] + (_draw(config) < cutoff["threshold"]).cast("long")
        return F.when(has_word(F.col("text")), copies).otherwise(0)

    return F.transform(plan["cuts"], count_copies)


def _with_sampling_plan(docs: DataFrame, config: MixConfig, plan_col: str) -> DataFrame:
    """Add a struct column with the size of the row's source and its cutoffs (`cuts`), one per budget."""
    with scratch_tables(docs.sparkSession) as materialize:
        doc_sizes = materialize(
            docs.select(
                "source", _word_count().alias("size"), _draw(config).alias("draw")
            )
        )
        sources = materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        cutoffs = materialize(
            _initial_cutoffs(_assign_source_weights(sources, config.weights), config)
        )
        n_cutoffs = cutoffs.count()
        for level in reversed(range(REFINEMENT_LEVELS)):
            cutoffs = materialize(
                _refine_cutoffs(
                    doc_sizes,
                    broadcast_if_small(cutoffs, n_cutoffs),
                    level * BUCKET_BITS,
                )
            )

        round_up = (2 * F.col("missing") > F.col("words")).cast("long")
        cutoff = F.struct(
            "budget",
            "target",
            "epochs",
            (F.col("bucket") + round_up).alias("threshold"),
        )
        plans = materialize_to_scratch(
            cutoffs.groupBy("source", "source_size").agg(
                F.sort_array(F.collect_list(cutoff)).alias("cuts")
            )
        )
    plans = broadcast_if_small(plans.select(F.struct("*").alias(plan_col)), n_cutoffs)
    return docs.join(plans, F.col("source").eqNullSafe(F.col(plan_col)["source"]))


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = number_rows(
        sources.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        "place",
    ).rows
    weight_cycle = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(weight_cycle, ((F.col("place") - 1) % len(weights)).cast("int"))
    )


def _allocate_word_budget(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> Column:
    """Allocate `word_budget` by weight, redistributing the excess of capped sources until no more hit their cap."""
    word_cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > word_cap
        totals = sources.agg(
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        capped_words, uncapped_weight = totals.first()
        next_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return F.least(F.col("weight") * words_per_weight, word_cap.cast("double"))
        words_per_weight = next_words_per_weight


def _initial_cutoffs(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of full epochs and the remaining words (`missing`) for each source and budget."""
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = [
        _allocate_word_budget(sources, total_words * fraction, config.max_epochs)
        for fraction in (config.budget, *config.nested_budgets)
    ]
    cutoffs = sources.select(
        "source",
        "source_size",
        F.posexplode(F.array(*targets)).alias("budget", "target"),
    )
    target_words = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    return cutoffs.withColumns(
        {
            "epochs": F.call_function("div", target_words, epoch_size),
            "missing": target_words % epoch_size,
            "bucket": F.lit(0).cast("long"),
        }
    )


def _refine_cutoffs(doc_sizes: DataFrame, cutoffs: DataFrame, shift: int) -> DataFrame:
    """Subdivide each cutoff's bucket and select the sub-bucket that exhausts the remaining word budget."""
    bucketed_docs = doc_sizes.select(
        F.col("source").alias("row_source"),
        "size",
        F.shiftright("draw", shift).alias("part"),
    )
    in_bucket = F.col("row_source").eqNullSafe(F.col("source")) & (
        F.shiftright("part", BUCKET_BITS) == F.col("bucket")
    )
    cutoffs = cutoffs.drop("words")
    histogram = (
        bucketed_docs.join(cutoffs, in_bucket)
        .groupBy(*cutoffs.columns, "part")
        .agg(F.sum("size").alias("words"))
    )

    window = Window.partitionBy("source", "budget").orderBy("part")
    remaining_words = F.col("missing") - (F.sum("words").over(window) - F.col("words"))
    sub_buckets = histogram.withColumns(
        {
            "missing": remaining_words,
            "bucket": F.col("part"),
            "next": F.lead("part").over(window),
        }
    )
    exhausts_budget = (F.col("missing") >= 0) & (
        (F.col("missing") < F.col("words")) | F.isnull("next")
    )
    return sub_buckets.filter(exhausts_budget).drop("part", "next")
