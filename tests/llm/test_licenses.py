"""All copyright holders in these tests are fictional."""

from __future__ import annotations

import textwrap
from collections import Counter

from tests.llm.corpora import (
    create_docs_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, get_query_plan, collect_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.jobs import document_licenses
from tillhouse.llm.license_texts import LICENSE_TEXTS, iter_license_variants
from tillhouse.llm.licenses import scan_licenses

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_texts(spark, texts):
    return collect_rows(
        scan_licenses(create_docs_df(spark, enumerate(texts))).orderBy("doc_id"),
        "licenses",
        "is_license",
    )


def test_each_known_variant_matches_only_its_own_license(spark):
    license_ids, texts = zip(*iter_license_variants())
    assert scan_texts(spark, texts) == [
        ((license_id,), True) for license_id in license_ids
    ]


def test_matching_ignores_formatting_and_spelling_variants(spark):
    commented_text = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["MIT"], 40), " * "
    ).replace("\n", "\r\n")
    mit_variants = [
        f"/*\n * Copyright (c) 2020 Example Ltd\n{commented_text}\n */",
        "MIT Licence\n\n© Someone\n"
        + LICENSE_TEXTS["MIT"]
        .upper()
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace('"', "“"),
        LICENSE_TEXTS["MIT"]
        .replace(" and ", " & ")
        .replace("COPYRIGHT HOLDERS", "copyright\nowners"),
    ]
    assert scan_texts(spark, mit_variants) == [(("MIT",), True)] * 3

    bulleted_text = (
        LICENSE_TEXTS["BSD-2-Clause"].replace("1. ", "(a) ").replace("2. ", "  * ")
    )
    bsd_variants = [
        f"Copyright 1999 Someone.{separator}All rights reserved.\n{bulleted_text}"
        for separator in " \n"
    ]
    assert scan_texts(spark, bsd_variants) == [(("BSD-2-Clause",), True)] * 2


def test_modified_license_does_not_match_original(spark):
    modified_texts = [
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        LICENSE_TEXTS["MIT"] + "Do no evil.",
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert scan_texts(spark, modified_texts) == [((), False)] * 4


def test_detects_notices_embedded_in_other_text(spark):
    text = f"A story.\nReleased under the MIT License.\n{LICENSE_TEXTS['MPL-2.0']}\nThe end."
    assert scan_texts(spark, [text]) == [(("MIT", "MPL-2.0"), False)]


def test_handles_edge_case_rows_with_custom_catalog(spark):
    catalog_rows = [
        (0, "B", "one"),
        (0, "A", "One!"),
        (0, "A", "one"),
        (0, "Blank", "..."),
        (0, "Null", None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(create_docs_df(spark, edge_case_documents())),
        create_docs_df(spark, catalog_rows, "id license text"),
    )
    expected = Counter(
        (doc_id, ("A", "B") if doc_id in (4, 5) else ())
        for doc_id, _ in edge_case_documents()
    )
    assert collect_row_counts(result_df, "doc_id", "licenses") == expected


def test_detects_all_notices_in_generated_corpus(spark, generated_dir):
    docs = collect_rows(read_table(spark, generated_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: {NOTICES[line] for line in text.split("\n") if line in NOTICES}
        for doc_id, text in docs
    }
    result_df = document_licenses(spark, generated_dir)
    assert {
        doc_id: set(license_ids)
        for doc_id, license_ids in collect_rows(result_df, "doc_id", "licenses")
    } == expected
    assert "Python" not in get_query_plan(result_df)
