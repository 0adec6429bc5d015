"""Tests for license detection against brute-force template verification at every offset."""

import pyarrow as pa
import pytest

from scorewright.llm import queries
from scorewright.llm.license_templates import (
    NOTICES,
    LicenseTemplate,
    standard_templates,
)
from scorewright.llm.licenses import (
    SHINGLE_WORDS,
    LicenseIndex,
    required_num_bands,
    scan_licenses,
)
from scorewright.llm.words import terms
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, generate_text

# License statements in the test documents, mapped to their license IDs.
STATEMENTS = {
    "All rights reserved": "All-Rights-Reserved",
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
    "under the MIT License": "MIT",
}


@pytest.fixture(scope="module")
def index():
    return LicenseIndex(standard_templates(), 0.8, 0.999)


def detect_licenses(index, texts):
    return [
        [match.license for match in matches] for matches in index.scan(pa.array(texts))
    ]


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_band_count_is_minimal_for_target_recall(similarity):
    n_bands = required_num_bands(similarity, 0.999)
    assert (
        (1 - similarity**2) ** n_bands <= 0.001 < (1 - similarity**2) ** (n_bands - 1)
    )


def test_prefers_exact_template_over_similar_ones_at_every_offset(index):
    cases = [
        (template, offset) for template in standard_templates() for offset in range(9)
    ]
    texts = [
        f"{generate_text(1, offset)} {template.text.upper()} {generate_text(2, offset)}"
        for template, offset in cases
    ]
    assert detect_licenses(index, texts) == [
        [template.license] for template, _ in cases
    ]


def test_retrieval_matches_brute_force_verification():
    templates = [
        LicenseTemplate(str(size), "made up", generate_text(size, size))
        for size in range(2, 90, 3)
    ]
    index = LicenseIndex(
        [*templates, LicenseTemplate("blank", "made up", "")], 0.8, 0.999
    )
    cases = [
        (template_id, seed)
        for template_id in range(len(templates))
        for seed in range(12)
    ]
    texts = [
        f"{generate_text('before', seed)} {replace_random_words(templates[template_id].text, template_id * seed // 20, seed)} end"
        for template_id, seed in cases
    ]

    def is_contained(template_id, text):
        shingles, _ = terms(pa.array([text])).shingles(SHINGLE_WORDS)
        return any(
            index.verify(shingles, template_id, offset)
            for offset in range(len(shingles))
        )

    expected = [
        [templates[template_id].license] * is_contained(template_id, text)
        for (template_id, _), text in zip(cases, texts)
    ]
    assert 0.3 < sum(map(len, expected)) / len(expected) < 0.9
    assert detect_licenses(index, texts) == expected


def test_containment_and_span_are_exact(index):
    notice = NOTICES["Unlicense"].replace("unencumbered", "simple")
    exact_matches, partial_matches = index.scan(
        pa.array(["one two: All Rights\nReserved!", f"so {notice}"])
    )
    assert exact_matches == [("All-Rights-Reserved", "restricted", 1.0, 2, 5)]
    assert partial_matches == [("Unlicense", "public domain", 0.8, 1, 12)]


def test_scattered_keywords_do_not_match(index):
    texts = [
        f"all rights {generate_text(1, 40)} rights reserved",
        "MIT",
        "all",
        "rights reserved",
    ]
    assert detect_licenses(index, texts) == [[]] * 4


def test_scan_handles_edge_cases_and_notices_at_end_of_long_text(spark):
    dual_licensed_text = (
        f"{generate_text(1, 50_000)} {NOTICES['MIT']} {NOTICES['BSD-3-Clause']}"
    )
    docs = corpora.table(spark, [*corpora.EDGE_CASE_ROWS, (1, dual_licensed_text)])
    actual = scan_licenses(docs.selectExpr("*", "1 as license_matches"))
    assert [row[0] for row in actual.select("license_matches.license").collect()] == [
        *[[]] * len(corpora.EDGE_CASE_ROWS),
        ["MIT", "BSD-3-Clause"],
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
    assert (
        scan_licenses(docs, templates=[]).where("size(license_matches) > 0").isEmpty()
    )


def test_license_scan_query_detects_expected_licenses(spark, medium_dir, documents):
    expected = {
        doc_id: ",".join(
            license_id
            for statement, license_id in STATEMENTS.items()
            if statement.lower() in text.lower()
        )
        for doc_id, text in documents.items()
    }
    actual = (
        queries.license_scan(spark, medium_dir).select("doc_id", "licenses").collect()
    )
    assert dict(actual) == expected and any(expected.values())
