import hashlib
import textwrap
from pathlib import Path

import pytest

from gridcast.llm import queries
from gridcast.llm.license_catalog import ALL_RIGHTS_RESERVED, TEXTS, known_licenses
from gridcast.llm.license_scan import scan
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

# The copyright holders in these tests are fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2019-2021 Example Widgets Ltd."
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def collect_license_findings(spark, texts, catalog_df=None):
    rows = (
        scan(
            make_documents_df(spark, enumerate(texts)),
            catalog_df or known_licenses(spark),
        )
        .orderBy("doc_id")
        .collect()
    )
    return [(row.license, row.licenses) for row in rows]


def test_matching_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    def generate_variants(text):
        yield text.upper()
        yield f"{COPYRIGHT_NOTICE}\r\n© 2020 Someone Else\r\nAll rights reserved.\r\n\r\n{text}"
        yield text.replace("icense", "icence").replace("http:", "https:").replace(
            " and ", " & "
        ).replace('"', "“")
        yield text.replace("\n1. ", "\n * ").replace("\n2. ", "\n(b) ").replace(
            "COPYRIGHT HOLDER", "COPYRIGHT\nOWNER"
        )
        yield textwrap.indent(
            f"Copyright [yyyy] [name of copyright owner]\n{text}", " * "
        )

    cases = [
        (name, variant)
        for name, text in TEXTS.items()
        for variant in generate_variants(text)
    ]
    rewrapped = TEXTS["MIT"].replace("above copyright", "above\ncopyright")
    cases.append(("MIT", f"The MIT License (MIT)\n\n{COPYRIGHT_NOTICE}\n\n{rewrapped}"))
    assert collect_license_findings(spark, [text for _, text in cases]) == [
        (name, [name]) for name, _ in cases
    ]


def test_modified_license_text_does_not_match(spark):
    mit = TEXTS["MIT"]
    texts = [
        mit.replace("free of charge", "for a fee"),
        f"{mit}\nNot for resale.",
        mit[:-20],
    ]
    assert (
        collect_license_findings(spark, [*texts, "Not released under the MIT License."])
        == [(None, [])] * 4
    )


def test_detects_full_line_license_notices(spark):
    notices = [
        "// SPDX-License-Identifier: Apache-2.0",
        "released under the MIT licence",
        "All Rights Reserved",
    ]
    text = "\n".join([generate_text(0, 50), *notices])
    assert collect_license_findings(spark, [text, "Licensed under CC BY-SA 4.0."]) == [
        (None, ["Apache-2.0", ALL_RIGHTS_RESERVED, "MIT"]),
        ("CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
    ]


def test_handles_catalog_with_duplicate_texts_and_nulls(spark):
    rows = [
        ("B", "Use freely."),
        ("A", "use FREELY"),
        ("C", None),
        ("D", "..."),
        (None, "Ask first."),
    ]
    catalog_df = spark.createDataFrame(rows, "license string, text string")
    assert collect_license_findings(
        spark, ["Use, freely!", "", "Ask first."], catalog_df
    ) == [("A", ["A"]), (None, []), (None, [])]
    assert collect_license_findings(spark, ["Use freely."], catalog_df.limit(0)) == [
        (None, [])
    ]


def test_matches_digest_only_catalog_entry(spark):
    digest = hashlib.sha256(b"usefreely").hexdigest()
    catalog_df = spark.createDataFrame(
        [("A", None, digest.upper())], "license string, text string, digest string"
    )
    assert collect_license_findings(
        spark, [f"{COPYRIGHT_NOTICE}\nUse,\nfreely!", "Use rarely."], catalog_df
    ) == [("A", ["A"]), (None, [])]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "CC0-1.0": "CC0-1.0",
        "GPL-3": "GPL-3.0",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [
        f"{COPYRIGHT_NOTICE}\n{(SYSTEM_LICENSES_DIR / file).read_text()}".replace(
            "icense", "icence"
        )
        for file in license_by_file
    ]
    modified_texts = [f"{text}\nNot for resale." for text in texts]
    assert collect_license_findings(spark, texts + modified_texts) == [
        (name, [name]) for name in license_by_file.values()
    ] + [(None, [])] * len(license_by_file)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    actual = scan(
        with_conflicting_columns(make_documents_df(spark, rows)), known_licenses(spark)
    ).collect()
    normalized_texts = [
        "".join(filter(str.isalnum, (row[1] or "").lower())) for row in rows
    ]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in normalized_texts]
    assert sort_rows(actual) == sort_rows(
        (row[0], digest, None, []) for row, digest in zip(rows, digests)
    )
    assert scan(make_documents_df(spark, []), known_licenses(spark)).count() == 0


def test_detects_license_notices_in_sample_documents(spark, medium_dir):
    documents_df = queries.read_table(spark, medium_dir, "documents")
    rows = (
        queries.document_licenses(spark, medium_dir)
        .join(documents_df, "doc_id")
        .collect()
    )
    flags = {
        (
            "MIT" in row.licenses,
            "Released under the MIT License." in row.text.split("\n"),
        )
        for row in rows
    }
    assert flags == {(True, True), (False, False)}
