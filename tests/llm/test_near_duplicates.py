"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.arrays import RaggedArray
from storepulse.llm.minhash import TensoredBanding
from storepulse.llm.near_duplicates import NearDuplicateRule, cluster_near_duplicates
from storepulse.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows


def compute_reference_clusters(texts: list) -> Counter:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_edge_cases_and_threshold_boundaries_match_reference(spark):
    exactly_at_threshold = [make_numbered_words(0, 79), make_numbered_words(0, 104)]
    below_threshold = [make_numbered_words(1000, 1078), make_numbered_words(1000, 1104)]
    transitive_chain = [
        make_numbered_words(2000 + 10 * step, 2100 + 10 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        "é",
        "É",
        *exactly_at_threshold,
        *below_threshold,
        *transitive_chain,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 500),
        long_text[: len(long_text) // 2],
    ]
    extra_ids = [None, 3, len(texts) - 1]
    extra_texts = [long_text, "one", "a shorter text under a used id"]
    docs = documents(spark, texts + extra_texts, ids=[*range(len(texts)), *extra_ids])
    assert collect_rows(
        cluster_near_duplicates(with_conflicting_columns(docs))
    ) == compute_reference_clusters(texts)


def test_groups_larger_than_block_size_match_reference(spark):
    original = generate_text("original", 120)
    passage = generate_text("passage", 100)
    texts = [apply_random_edits(original, seed, 1 + seed % 6) for seed in range(150)]
    texts += [
        f"{passage} {generate_text(seed, 8 + seed % 40)}" for seed in range(100)
    ] + [original] * 100
    rule = NearDuplicateRule(block_documents=16, part_links=60)
    assert collect_rows(
        cluster_near_duplicates(documents(spark, texts), rule)
    ) == compute_reference_clusters(texts)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            queries.near_duplicates(spark, sample_dir),
            NEAR_DUPLICATE_CLUSTERS_SQL,
            sample_dir,
        )
        > 0
    )


@pytest.mark.parametrize("shared", [20, 40, 75])
def test_collision_rate_matches_theoretical_probability(shared):
    banding, num_pairs = TensoredBanding(), 2000
    shingle_hashes = np.random.default_rng(1).integers(
        0, 1 << 63, (num_pairs, 100), np.uint64
    )

    def compute_half_keys(size: int) -> np.ndarray:
        shingle_sets = RaggedArray.from_lengths(
            shingle_hashes[:, :size].ravel(), [size] * num_pairs
        )
        return banding.half_keys(shingle_sets).values.reshape(
            num_pairs, banding.halves, 2
        )

    collided = (
        (compute_half_keys(100) == compute_half_keys(shared)).any(axis=1).all(axis=1)
    )
    assert collided.mean() == pytest.approx(
        banding.collision_probability(shared / 100), abs=0.03
    )
