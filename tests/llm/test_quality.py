"""Tests for quality counts against a pure-Python reference, and for IQR fences per language and source."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import queries
from storepulse.llm.documents import LABELS
from storepulse.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    QualitySignal,
    compute_iqr_fences,
    evaluate_quality,
    build_signal_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def make_markup_text(seed: object) -> str:
    return generate_text(seed, 80).replace(" ", "* ")


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "A", "é😀", "<#>", " ", " ", "\n", "\r\n"], k=row))
        for row in range(300)
    ]
    distinct_words = [f"w{number}" for number in range(75)]
    texts += [" ".join(distinct_words[:size]) for size in (49, 50)]
    texts += [
        " ".join(distinct_words[:size] + distinct_words[:25]) for size in (74, 75)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text("long", 60_000), "spam " * 60_000]
    ids = [None, 7, 7, *range(3, len(texts))]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    expected = Counter(
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in zip(ids, texts)
    )
    assert collect_rows(quality_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_fences_use_own_group_or_fall_back_to_broader_group(spark):
    baseline_rows = [("en", "news", generate_text(row, 80)) for row in range(400)]
    baseline_rows += [("en", None, make_markup_text(row)) for row in range(60)] + [
        (None, "wiki", make_markup_text(row)) for row in range(60)
    ]
    expected_kept = {
        ("en", "news"): False,
        ("en", None): True,
        ("en", "new"): False,
        (None, "new"): True,
        ("x", "y"): False,
    }
    langs, sources, texts = zip(
        *[(*group, make_markup_text("probe")) for group in expected_kept],
        *baseline_rows,
    )
    quality_by_id = index_by_doc_id(
        evaluate_quality(documents(spark, texts, langs=langs, sources=sources))
    )
    assert [quality_by_id[row].kept for row in range(len(texts))] == [
        *expected_kept.values()
    ] + [True] * len(baseline_rows)
    assert quality_by_id[0].outliers == ["symbols"]


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    rules = QualityRules(
        spread=0, signals=[QualitySignal("ratio", "part", "whole", slack=0)]
    )
    values = np.random.default_rng(0).integers(1, 10**6, 2001)
    df = make_df(
        spark,
        "lang string, source string, part long, whole long",
        [("a", "b", int(v), 1) for v in values],
    )
    partial_sketches = [
        build_signal_sketches(df.where(F.col("part") % 2 == remainder), rules.signals)
        for remainder in (0, 1)
    ]
    (merged,) = compute_iqr_fences(
        partial_sketches[0].union(partial_sketches[1]), rules
    ).collect()
    assert [merged] == compute_iqr_fences(
        build_signal_sketches(df, rules.signals), rules
    ).collect()
    assert tuple(merged.fences["ratio"]) == pytest.approx(
        tuple(np.quantile(values, [0.25, 0.75])), rel=0.01
    )


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    labelled_df = (
        queries.quality(spark, sample_dir)
        .where("NOT base_failed")
        .join(LABELS.read(spark, sample_dir), "doc_id")
    )
    assert (
        np.mean([row.kept == bool(row.quality) for row in labelled_df.collect()]) > 0.95
    )
