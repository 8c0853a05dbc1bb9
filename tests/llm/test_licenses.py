"""Tests for license expression parsing and phrase search.

Expressions are checked against hand-computed results and phrase search against a naive scan. All notices are
synthetic test data.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithwork.llm import queries
from kithwork.llm.licenses.catalogue import NOTICES, USAGE_CATEGORIES
from kithwork.llm.licenses.expressions import parse_expression, to_postfix
from kithwork.llm.licenses.scan import LicenseScanner, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, generate_text
from tests.support import assert_rows, collect_rows

SPDX_TAG = "SPDX-License-Identifier:"


@pytest.mark.parametrize(
    ("text", "postfix"),
    [
        ("a OR b AND c", "a b c and or"),
        ("(a or b) and c", "a b or c and"),
        ("a AND b WITH x OR c", "a b x with and c or"),
        ("a OR b OR c */ OR d", "a b or c or"),
        ("a\nOR b", "a"),
        ("a) and more", "a"),
        ("(" * 5000 + "a" + ")" * 5000, "a"),
        *[
            (malformed, "")
            for malformed in (
                "",
                "a OR",
                "AND a",
                "(a OR b",
                "()",
                "a WITH (b)",
                "(a b)",
            )
        ],
    ],
    ids=lambda value: value[:24],
)
def test_to_postfix_respects_operator_precedence(text, postfix):
    assert to_postfix(text)[0] == postfix.split()


@pytest.mark.parametrize(
    ("text", "labels", "usage"),
    [
        ("MIT OR GPL-3.0-or-later", ["mit", "gpl-3"], "permissive"),
        ("MIT AND GPL-2.0+", ["mit", "gpl-2"], "copyleft"),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2"], "weak-copyleft"),
        ("Apache-2.0 WITH Extra-Clause", ["apache-2"], "unknown"),
        (
            "BSD-3-Clause OR LGPL-2.1 AND CC-BY-NC-SA-4.0",
            ["bsd-3-clause", "lgpl-2.1", "cc-by-nc-sa-4"],
            "permissive",
        ),
        ("(ISC OR MIT) AND CC-BY-NC-4.0.", ["isc", "mit", "cc-by-nc-4"], "restricted"),
        ("LicenseRef-house", ["licenseref-house"], "unknown"),
    ],
)
def test_parse_expression_returns_labels_and_usage(text, labels, usage):
    expression = parse_expression(text)
    assert (expression.labels, USAGE_CATEGORIES[expression.usage]) == (labels, usage)


LICENSE_FRAGMENTS = [
    "under the ",
    "MIT",
    " license",
    "License, Version 2",
    "apache ",
    "CC",
    "-by_",
    "nc",
    ".0",
    "é",
    " ",
    "\n\n",
]
LICENSE_FRAGMENTS += [
    *EDGE_CASE_TEXTS[1:],
    *(notice.phrase + " " for notice in NOTICES[:4]),
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(LICENSE_FRAGMENTS), max_size=14).map("".join))
def test_scanner_finds_all_phrase_occurrences(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    expected_matches = [
        (position, *notice)
        for notice in NOTICES
        for position in range(len(words))
        if words[position : position + notice.phrase.count(" ") + 1]
        == notice.phrase.split()
    ]
    assert LicenseScanner(NOTICES).scan(text.encode())[:2] == (
        len(words),
        sorted(expected_matches),
    )


def test_classifies_usage_from_spdx_tags_and_notices(spark):
    cases = {
        f"/* é {SPDX_TAG} MIT OR CC-BY-NC-4.0 */": (
            ["cc-by-nc", "cc-by-nc-4", "mit"],
            "permissive",
            1.0,
        ),
        f"{SPDX_TAG} MIT\nFigures are CC BY-NC.": (
            ["cc-by-nc", "mit"],
            "restricted",
            1.0,
        ),
        f"{SPDX_TAG} (MIT OR": (["unreadable-tag"], "unknown", 0.4),
        "All rights reserved. Released under the MIT License.": (
            ["all-rights-reserved", "mit"],
            "permissive",
            0.9,
        ),
        "All rights reserved.": (["all-rights-reserved"], "restricted", 0.4),
        "We submit licenses.": ([], None, 0.0),
    }
    result = scan_licenses(documents(spark, list(cases)).withColumn("labels", F.lit(0)))
    expected = [(doc_id, *row) for doc_id, row in enumerate(cases.values())]
    assert_rows(result.select("doc_id", "labels", "usage", "score"), expected)
    assert not collect_rows(scan_licenses(documents(spark, [])))


def test_report_lists_base_notices_separately(spark, tmp_path):
    multi_license_text = "CC-BY-NC; Apache License,\nVersion 2.0; GPLv3; cc by nc"
    rows = [
        (1, multi_license_text),
        (1, multi_license_text),
        (2, None),
        (None, generate_text(0, 50_000) + " under the MIT license"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.license_report(spark, str(tmp_path)),
        [
            *[
                (
                    1,
                    12,
                    3,
                    0,
                    9,
                    "apache-2,cc-by-nc",
                    "apache-2,cc-by-nc,gpl-3",
                    0.9,
                    "restricted",
                )
            ]
            * 2,
            (2, 0, 0, None, None, "", "", 0.0, None),
            (None, 50_004, 1, 50_000, 50_000, "mit", "mit", 0.9, "permissive"),
        ],
    )
