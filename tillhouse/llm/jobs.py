"""Preconfigured jobs for the operators. Each takes a session and a folder of corpus tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import mark_repeated_lines
from tillhouse.llm.lsh_forest import find_near_duplicates
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.packing import pack_by_length
from tillhouse.llm.pii import format_spans, detect_pii, fit_span_classifier
from tillhouse.llm.pii_labelers import BASE_PII_KINDS
from tillhouse.llm.quality_rules import assess_quality
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.toxicity import fit_severity, score_severity
from tillhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

TRAINING_MIX = MixConfig(
    weights=(5, 2, 1), budget=1.0, nested_budgets=(0.5, 0.1), max_epochs=3
)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
BASE_RULES = ["length", "repeated_words"]


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into batches of similar length."""
    return pack_by_length(_texts(spark, folder), Tokenizer())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, along with per-kind counts and a SHA-256 digest of its base spans."""
    docs = _texts(spark, folder)
    detected = detect_pii(docs, fit_span_classifier(docs))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detected.select(
        "doc_id",
        *map(count_base_spans, BASE_PII_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base_spans)).cast("long").alias("n_added"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line-level deduplication, with the indices of the removed lines."""
    marked = mark_repeated_lines(_texts(spark, folder))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return marked.select(
        "doc_id", F.col("deduplicated_text").alias("text"), n_removed, "removed_lines"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching URL rule, falling back to the models."""
    classified = classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(_texts(spark, folder)).drop("text")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the `toxic` labels and score each document's expected severity from 0 (harmless) to 2 (severe)."""
    docs = _texts(spark, folder)
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_severity(docs, fit_severity(docs, labels, split_flags=True)).drop(
        "text"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component of near-duplicates, and whether it has the component's lowest id."""
    components = find_near_duplicates(_texts(spark, folder)).drop("text")
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_mix(read_table(spark, folder, "documents"), TRAINING_MIX)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "nested_copies",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result. `base_failed` flags too short or repetitive texts."""
    assessed = assess_quality(_texts(spark, folder))
    base_failed = F.arrays_overlap("broken_rules", F.lit(BASE_RULES)).alias(
        "base_failed"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id", *count_columns, base_failed, "kept", "broken_rules"
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
