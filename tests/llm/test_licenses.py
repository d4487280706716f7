"""Signature rules, their keyword gates and the suppression of overlaps. The notices are made up for the tests."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.llm import corpus, queries
from starmart.llm.license_rules import RULES, parse_rules
from starmart.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_rows, create_df, sample_dir

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def get_unsuppressed_labels(text, rules=RULES):
    return [
        detection.label
        for detection in LicenseScanner(rules).scan(text.encode())[1]
        if not detection.suppressed
    ]


@settings(
    database=None,
    deadline=None,
    derandomize=True,
    max_examples=5,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        example = data.draw(
            st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True)
        )
        assert get_unsuppressed_labels(f"Before: {example}. After", [rule])[:1] == [
            rule.label
        ], rule


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("CC-BY-NC-SA, or else\nCC BY", ["cc-by-nc-sa", "cc-by"]),
        ("// SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["gpl"]),
        ("the Lesser GNU General Public License", ["lgpl"]),
        (
            "GNU General Public License, version 2, with the Classpath exception",
            ["gpl-linking"],
        ),
        (
            "This is not licensed under the MIT License. All rights reserved.",
            ["denied", "all-rights-reserved"],
        ),
        ("see creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        ("Creative Commons Namensnennung - Nicht kommerziell", ["cc-by-nc"]),
        ("Tous droits réservés", ["all-rights-reserved"]),
        (
            "submit licenses, a mit license\N{EM DASH}like thing, Apache helicopters, a gnu, 50 cc bypass",
            [],
        ),
    ],
)
def test_most_specific_match_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_equal_priority_rules_suppress_only_contained_matches():
    rules = parse_rules(
        5, "inner b b\nleft a a b\nright c b c\nsame_span a a b"
    ) + parse_rules(4, "weaker d c d")
    assert get_unsuppressed_labels("a b c d b", rules) == ["left", "right", "inner"]


def test_scan_handles_edge_cases_and_column_name_collisions(spark):
    trailing_notice_text = "word " * 100_000 + "MIT License"
    rows = [
        (doc_id, text, "old", "old")
        for doc_id, text in enumerate(
            [None, "", trailing_notice_text, trailing_notice_text]
        )
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, detections string, licenses string", rows
    )
    scanned_df = scan_licenses(docs_df).select(
        "n_words", "detections.first_word", "licenses", "license_score"
    )
    assert_rows(scanned_df, [(0, [], [], 0.0), (100_002, [100_000], ["mit"], 0.6)] * 2)
    assert scan_licenses(create_df(spark, DOCUMENT_SCHEMA, [])).collect() == []


def test_reports_every_occurrence_of_common_license_phrases(spark, tmp_path):
    texts = [
        row.text
        for row in corpus.read_documents(spark, sample_dir("sf0.001")).collect()
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc cc by by CC_BY-nc not released under the MIT\nlicense",
        "Apache\N{NO-BREAK SPACE}License",
    ]
    create_df(spark, "doc_id long, text string", enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = sorted(queries.license_findings(spark, str(tmp_path)).collect())
    for finding, text in zip(findings, texts, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        assert finding[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(finding.labels.split(","))
        assert (finding.score > 0) == bool(
            matches or "All rights reserved" in (text or "")
        )
