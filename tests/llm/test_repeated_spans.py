"""Tests for repeated-span removal against a brute-force substring lookup, and suffix order against a naive sort."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.arrays import RaggedArray, expand_ranges
from storepulse.llm.prefix_free import PrefixFreeParser
from storepulse.llm.repeated_spans import ShardingConfig, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def compute_reference_removals(texts: dict, length: int = 50) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        substrings = [
            content[start : start + length]
            for start in range(len(content) - length + 1)
        ]
        removal_mask = bytearray(len(content))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = b"\x01" * length
        seen.update(substrings)
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results[doc_id] = (
            len(content),
            spans,
            bytes(
                byte
                for byte, is_removed in zip(content, removal_mask)
                if not is_removed
            ),
        )
    return results


def collect_removals(df) -> dict:
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in index_by_doc_id(df).items()
    }


def test_edge_cases_and_length_boundaries_match_reference(spark):
    min_span = generate_text("fifty", 20)[:50]
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        min_span,
        f"<{min_span}>",
        f"[{min_span[:49]}]",
        min_span[:25],
        min_span[25:],
        "é" * 40,
        "xé" + "é" * 25,
    ]
    texts += [
        "a" * 300,
        "b" + "a" * 60,
        f"{generate_text('twice', 30)} " * 2,
        long_text,
        apply_random_edits(long_text, 0, 900),
    ]
    ids = [1 << 40, *range(-3, len(texts) - 4)]
    docs = documents(
        spark, [*texts, long_text, min_span, "short"], ids=[*ids, None, ids[8], ids[-1]]
    )
    assert collect_removals(
        remove_repeated_spans(with_conflicting_columns(docs))
    ) == compute_reference_removals(dict(zip(ids, texts)))


@pytest.mark.parametrize(("length", "hot_documents"), [(50, 3), (12, 10**6)])
def test_highly_repetitive_text_matches_reference(spark, length, hot_documents):
    rng = random.Random(0)
    passage = generate_text("passage", 80)
    texts = [apply_random_edits(passage, seed, seed % 4) for seed in range(100)]
    texts += [
        "".join(rng.choices(["a" * 9, "ab" * 4, "b"], k=rng.randrange(40)))
        for _ in range(100)
    ]
    rng.shuffle(texts)
    result = remove_repeated_spans(
        documents(spark, texts),
        length,
        ShardingConfig(min_shards=7, hot_documents=hot_documents),
    )
    assert collect_removals(result) == compute_reference_removals(
        dict(enumerate(texts)), length
    )


def test_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_sample_report_matches_reference(spark, sample_dir):
    expected = compute_reference_removals(
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    )
    assert collect_rows(queries.repeated_spans(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é", max_size=90), min_size=1, max_size=5),
    st.integers(8, 30),
)
def test_prefix_free_parse_preserves_suffix_order(texts, depth):
    parser = PrefixFreeParser(depth)
    content = RaggedArray.from_binary(pa.array(texts))
    phrases = parser.parse(content)
    starts = expand_ranges(phrases.starts, phrases.counts)
    assert (
        starts.tolist()
        == expand_ranges(
            content.offsets[:-1], np.maximum(content.lengths - depth + 1, 0)
        ).tolist()
    )

    sizes = phrases.counts + depth - 1
    phrase_bytes = RaggedArray.from_lengths(
        content.values[expand_ranges(phrases.starts, sizes)], sizes
    )
    keys = parser.suffix_keys(phrase_bytes, phrases.triggers - phrases.starts).values
    substrings = [content.values[start : start + depth].tobytes() for start in starts]
    ranks = {substring: rank for rank, substring in enumerate(sorted(set(substrings)))}
    assert np.unique(keys, return_inverse=True)[1].tolist() == [
        ranks[substring] for substring in substrings
    ]
