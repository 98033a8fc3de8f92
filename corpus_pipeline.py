"""Pipeline from raw documents to training batches: quality filtering, line and document deduplication, mixing and packing.

Each stage takes a SparkSession, the output of the previous stage, and the directory of corpus tables.
Every stage except the last preserves its input columns, regardless of their names.

The first stage drops null texts and texts without words. Null IDs and sources pass through every stage.
The third stage removes duplicate rows and keeps the lowest ID in each group of duplicates. Long texts are
processed whole, and are only split into sequences by the last stage. An empty table yields an empty batch layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.jobs import TRAINING_MIX
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.lsh_forest import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.packing import pack_by_length
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.scratch import scratch_tables, materialize_to_scratch
from tillhouse.llm.tokenizer import Tokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, drop documents left empty, and recompute `n_chars` if present."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack sequences of similar length into batches."""
    return pack_by_length(docs, Tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_scratch(final_stage(spark, docs, sf_dir))
