"""License detection by hash lookup of canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, list
markers, copyright lines and equivalent spellings. Any other change of wording produces a different
digest, so a modified license never matches the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import DOCUMENT_KEY, join_document_results, text_key
from tillhouse.llm.license_texts import iter_license_variants
from tillhouse.llm.text import let, null_to_empty
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.joins import broadcast_if_small, prepare_for_skew_join

_LINE_START = r"\n[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_SIGN = r"(?:copyright:? *+(?:\(c\)|©|[0-9\[<])|©|\(c\) *+[0-9]{4})"
COPYRIGHT_LINE = _LINE_START + _COPYRIGHT_SIGN + r"[^\n]*?(?=all rights reserved|\n)"
LIST_MARKER = _LINE_START + r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)] ++(?=\p{L})"
RIGHTS_RESERVED = "allrightsreserved"

# Maps equivalent spellings and symbols to their canonical form.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def build_license_catalog(spark: SparkSession) -> DataFrame:
    return literal_frame(
        spark,
        iter_license_variants(),
        StructType.fromDDL("license string, text string"),
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add `licenses` (sorted license identifiers) and `is_license` (whether the entire text is a license) to each row.

    `catalog` has one (`license`, `text`) row per known variant. A match on the full text takes precedence.
    Otherwise, paragraph and line matches are used, which detects notices embedded in other text.

    A null or empty text has no licenses and never matches an empty catalog entry. If several licenses share a
    text, all are returned. Duplicate rows get identical results. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    catalog = build_license_catalog(docs.sparkSession) if catalog is None else catalog
    canonical_catalog = catalog.select(
        "license",
        let(canonicalize_lines(F.col("text")), _concat_lines).alias("wording"),
    )
    catalog_digests = canonical_catalog.filter(F.col("wording") != "").select(
        "license", F.sha2("wording", 256).alias("digest")
    )

    passages = F.posexplode(
        let(canonicalize_lines(F.col("text")), _candidate_passages)
    ).alias("place", "wording")
    keyed = docs.select("doc_id", text_key(), "text")
    digests = keyed.select(*DOCUMENT_KEY, passages).select(
        *DOCUMENT_KEY, "place", F.sha2("wording", 256).alias("digest")
    )
    matches = digests.join(
        broadcast_if_small(catalog_digests, catalog.count()), "digest"
    ).groupBy(*DOCUMENT_KEY)
    full_text_licenses = F.collect_set(F.when(F.col("place") == 0, F.col("license")))
    is_license = F.size(full_text_licenses) > 0
    license_ids = F.sort_array(
        F.when(is_license, full_text_licenses).otherwise(F.collect_set("license"))
    )
    joined = join_document_results(
        docs,
        prepare_for_skew_join(
            matches.agg(license_ids.alias("licenses"), is_license.alias("is_license"))
        ),
    )
    return joined.withColumn("licenses", F.coalesce("licenses", F.array())).fillna(
        {"is_license": False}
    )


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and line breaks, using canonical spellings."""
    padded = F.concat(F.lit("\n"), F.lower(null_to_empty(text)), F.lit("\n"))
    stripped = F.regexp_replace(
        F.regexp_replace(padded, COPYRIGHT_LINE, "\n"), LIST_MARKER, "\n"
    )
    normalized = F.regexp_replace(
        F.replace(stripped, F.lit(" "), F.lit("")), r"[^\p{L}\p{N}\n&]+", ""
    )
    for variant, canonical in {
        **CANONICAL_SPELLINGS,
        "copyright\nowner": "copyright\nholder",
    }.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def _concat_lines(lines: Column) -> Column:
    """Concatenate lines. "All rights reserved" before other text counts as part of a copyright line and is dropped."""
    return F.regexp_replace(
        F.replace(lines, F.lit("\n"), F.lit("")), f"{RIGHTS_RESERVED}(?=.)", ""
    )


def _candidate_passages(lines: Column) -> Column:
    """Return the distinct passages to look up: the full text first, then its paragraphs and lines."""
    paragraphs = F.when(
        lines.contains("\n\n"), F.transform(F.split(lines, "\n\n"), _concat_lines)
    ).otherwise(F.array())
    return F.array_distinct(
        F.concat(F.array(_concat_lines(lines)), paragraphs, F.split(lines, "\n"))
    )
