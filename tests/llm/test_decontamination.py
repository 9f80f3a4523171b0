"""Tests for greedy string tiling against a reference implementation, and for benchmark contamination detection."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.decontamination import (
    ContaminationRule,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from storepulse.llm.documents import BENCHMARK
from storepulse.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

BENCHMARK_ITEM = [f"q{number}é" for number in range(40)]
OTHER_BENCHMARK_ITEM = generate_text("other item", 20)


def compute_reference_tiles(item: list, text: list, min_match: int) -> list:
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                pairs = [*zip(item[item_start:], text[text_start:]), (0, 1)]
                length = next(
                    index
                    for index, (item_token, text_token) in enumerate(pairs)
                    if item_token != text_token
                )
                best = max(
                    best, (item_start, text_start, length), key=lambda tile: tile[2]
                )
        item_start, text_start, length = best
        if length < min_match:
            return tiles
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ["used"] * length, ["taken"] * length
        tiles.append(best)


@pytest.fixture
def benchmark(spark):
    rows = [
        (1, " ".join(BENCHMARK_ITEM)),
        (1, " ".join(BENCHMARK_ITEM)),
        (2, OTHER_BENCHMARK_ITEM),
        (3, "two words"),
        (4, None),
        (None, ""),
    ]
    return make_df(spark, BENCHMARK.schema, rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=35),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, text, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert sorted(tiles) == sorted(compute_reference_tiles(item, text, min_match))


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_reports_coverage_of_injected_items(spark, benchmark, block_bytes):
    def join_with_filler(*parts: list) -> str:
        return f" {generate_text('filler', 9)} ".join(" ".join(part) for part in parts)

    expected_coverage = {
        f"{generate_text('long', 50_000)} {join_with_filler(BENCHMARK_ITEM)}": 1.0,
        join_with_filler(
            BENCHMARK_ITEM[30:],
            BENCHMARK_ITEM[10:20],
            BENCHMARK_ITEM[:10],
            BENCHMARK_ITEM[20:30],
        ): 1.0,
        ", ".join(BENCHMARK_ITEM).upper(): 1.0,
        join_with_filler(BENCHMARK_ITEM[:20]): 0.5,
        join_with_filler(BENCHMARK_ITEM[:19]): 0.0,
        join_with_filler(BENCHMARK_ITEM[:15], BENCHMARK_ITEM[:15]): 0.0,
        join_with_filler(
            *(BENCHMARK_ITEM[start : start + 3] for start in range(0, 40, 3))
        ): 0.0,
        join_with_filler(BENCHMARK_ITEM, [OTHER_BENCHMARK_ITEM]): 1.0,
    } | dict.fromkeys(EDGE_CASE_TEXTS, 0.0)
    docs = with_conflicting_columns(documents(spark, list(expected_coverage)))
    report = index_by_doc_id(
        build_contamination_report(
            docs, benchmark, ContaminationRule(block_bytes=block_bytes)
        )
    )
    assert [
        (report[doc_id].coverage, report[doc_id].contaminated)
        for doc_id in range(len(expected_coverage))
    ] == [(coverage, coverage > 0) for coverage in expected_coverage.values()]
    assert (
        report[7].n_items,
        report[7].item_id,
        report[6].n_items,
        report[6].item_id,
    ) == (2, 1, 0, None)


def test_matches_include_tiles(spark, benchmark):
    (match,) = find_benchmark_matches(
        documents(spark, [" ".join(["x", *BENCHMARK_ITEM[25:], *BENCHMARK_ITEM[:25]])]),
        benchmark,
    ).collect()
    assert list(map(tuple, match.tiles)) == [(0, 16, 25), (25, 1, 15)]


def test_duplicate_and_null_ids(spark, benchmark):
    docs = documents(
        spark,
        [OTHER_BENCHMARK_ITEM, "clean", "clean", OTHER_BENCHMARK_ITEM, "clean"],
        ids=[1, 1, 1, None, None],
    )
    assert collect_rows(
        build_contamination_report(docs, benchmark), "doc_id", "n_items"
    ) == Counter([(1, 1), (None, 1)])
    assert collect_rows(drop_contaminated(docs, benchmark), "doc_id", "text") == {
        (1, "clean"): 2,
        (None, "clean"): 1,
    }


def test_empty_tables(spark, benchmark):
    assert build_contamination_report(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [OTHER_BENCHMARK_ITEM]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"] for row in read_sample_rows(sample_dir, "benchmark")]
    expected_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir)
        if any(item in row["text"] for item in items)
    }
    flagged_ids = set(
        index_by_doc_id(queries.contamination(spark, sample_dir).where("contaminated"))
    )
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
