"""Tests for detecting license notices in documents."""

import pytest

from storepulse.llm import queries
from storepulse.llm.license_templates import TEMPLATES, LicenseTemplate
from storepulse.llm.licenses import WindowBanding, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def test_banding_meets_target_miss_rate():
    banding = WindowBanding()
    assert (1 - (1 / 3) ** banding.rows) ** banding.bands <= banding.miss_rate


def test_detects_every_template_at_every_alignment(spark):
    cases = [
        (template, prefix_len, suffix_len)
        for template in TEMPLATES
        for prefix_len in range(4)
        for suffix_len in (0, 1, 9)
    ]
    texts = [
        f"{generate_text(prefix_len, prefix_len)} {template.text}. {generate_text(suffix_len, suffix_len)}"
        for template, prefix_len, suffix_len in cases
    ]
    result_df = scan_licenses(documents(spark, texts))
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Pandas", "MapInArrow", "NestedLoop")
    )
    results = index_by_doc_id(result_df)
    for doc_id, (template, prefix_len, _) in enumerate(cases):
        assert results[doc_id].licenses == [template.license]
        assert (
            results[doc_id].notices[0].containment,
            results[doc_id].notices[0].first_word,
        ) == (1.0, prefix_len)


def test_edited_fragmented_and_edge_case_texts(spark):
    bsd_text = next(
        template.text for template in TEMPLATES if template.license == "BSD"
    )
    words = bsd_text.split()
    expected = {
        apply_random_edits(bsd_text, 1, 1).upper().replace(" ", "\n * "): ["BSD"],
        f"{generate_text('long', 60_000)} all RIGHTS reserved": ["Proprietary"],
        "Released under the MIT License. All rights reserved. "
        * 50: ["MIT", "Proprietary"],
        "This work is licensed under the GNU General Public License, version 9": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        " ".join(words[:10]): [],
        f" {generate_text('gap', 60)} ".join(
            " ".join(words[start : start + 5]) for start in range(0, len(words), 4)
        ): [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    results = index_by_doc_id(
        scan_licenses(with_conflicting_columns(documents(spark, list(expected))))
    )
    assert [results[doc_id].licenses for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_duplicate_and_null_ids_with_custom_templates(spark):
    docs = documents(
        spark,
        ["free for all", "nothing", "free for all", "free for all"],
        ids=[1, 1, None, None],
    )
    results = index_by_doc_id(
        scan_licenses(docs, [LicenseTemplate("Own", "Free for all!")])
    )
    assert {doc_id: row.licenses for doc_id, row in results.items()} == {
        1: ["Own"],
        None: ["Own"],
    }
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(docs, [LicenseTemplate("Own", "too short")])


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_sample_results_match_substring_search(spark, sample_dir):
    results = index_by_doc_id(queries.licenses(spark, sample_dir))
    for row in read_sample_rows(sample_dir):
        expected_licenses = sorted(
            {template.license for template in TEMPLATES if template.text in row["text"]}
        )
        assert (
            results[row["doc_id"]].licenses == ",".join(expected_licenses)
            or 0.8 <= results[row["doc_id"]].containment < 1
        )
    assert any(row.n_licenses for row in results.values())
