"""Tests for source mixing: capped targets, splitting-tree sampling and output shards."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    build_mix_report,
    mix_sources,
    cyclic_weights,
)
from storepulse.llm.splitting_tree import sample_shard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

SMALL_SHARD_MIX = MixConfig(
    cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2, block_words=40, shard_blocks=16
)


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 40, 150], [3, 1, 2], 1.5, 2) == [20, 80, 200]
    assert compute_capped_targets([10, 0, 10], [1, 5, 0], 3, 2) == [20, 0, 0]
    with pytest.raises(ValueError, match="weight"):
        compute_capped_targets([10, 10], [1], 1, 1)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 70), min_size=1, max_size=5),
    st.integers(1, 13),
    st.integers(0, 99),
)
def test_shards_contain_every_block_exactly_once(quotas, num_shards, seed):
    shard_blocks = [
        list(zip(*sample_shard(np.array(quotas), shard, num_shards, seed)))
        for shard in range(num_shards)
    ]
    assert sorted(sum(shard_blocks, [])) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_shard_sampling_is_hypergeometric():
    counts = [
        np.count_nonzero(sample_shard(np.array([300, 700]), 3, 10, seed)[0] == 0)
        for seed in range(1000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.5)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.15)


def test_shards_match_target_word_counts_exactly(spark):
    texts = [generate_text(row, 5 + row % 30) for row in range(300)] + [
        generate_text("long", 30_000),
        *EDGE_CASE_TEXTS,
    ]
    sources = [
        ["b", "b", "b", "Z", "é", "", None][row % 7] for row in range(len(texts))
    ]
    ids = [*range(len(texts)), None, 0, 1]
    docs = documents(
        spark,
        [*texts, "no id", texts[0], "short"],
        ids,
        sources=[*sources, "b", "b", "b"],
    )
    report = index_by_doc_id(
        build_mix_report(with_conflicting_columns(docs), SMALL_SHARD_MIX)
    )
    assert [report[row].size for row in range(len(texts))] == [
        len((text or "").encode().split()) for text in texts
    ]

    source_order = ["", "Z", "b", "é", None]
    sizes = [
        sum(row.size for row in report.values() if row.source == source)
        for source in source_order
    ]
    for source, size, target in zip(
        source_order, sizes, compute_capped_targets(sizes, [3, 1, 2, 3, 1], 1.5, 2)
    ):
        rows = [row for row in report.values() if row.source == source]
        assert {(row.source_size, row.target) for row in rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in rows) == round(target)
        assert all(0 <= row.taken <= 2 * row.size for row in rows)

    words_by_doc = Counter()
    positions_by_shard = defaultdict(list)
    truncated_by_source = Counter()
    for row in mix_sources(
        with_conflicting_columns(docs).repartition(3), SMALL_SHARD_MIX
    ).collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(row.text.encode().split()) == row.words
        )
        words_by_doc[row.doc_id] += row.words
        truncated_by_source[row.source] += row.text != texts[row.doc_id]
        positions_by_shard[row.shard].append(row.position)
    assert words_by_doc == {
        doc_id: row.taken for doc_id, row in report.items() if row.taken
    }
    assert max(truncated_by_source.values()) <= 1
    assert len(positions_by_shard) > 1 and all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_samples_no_words(spark, texts):
    assert collect_rows(
        build_mix_report(documents(spark, texts), SMALL_SHARD_MIX), "taken"
    ) == Counter([(0,)] * len(texts))


def test_source_mix_is_deterministic(spark, sample_dir):
    assert collect_rows(queries.source_mix(spark, sample_dir)) == collect_rows(
        queries.source_mix(spark, sample_dir)
    )
