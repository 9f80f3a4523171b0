"""Tests for each corpus pipeline stage, including edge-case rows. The password used here is fake."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from storepulse.llm.documents import BENCHMARK, DOCUMENTS
from storepulse.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, write_parquet


def test_each_stage_removes_only_targeted_rows(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    original = generate_text("original", 200)
    write_parquet(
        Path(BENCHMARK.path(tmp_path)),
        BENCHMARK.schema,
        [(0, benchmark_item), (1, None)],
    )
    clean = [
        (0, original),
        (1, generate_text("long", 30_000)),
        (2, f"{generate_text(2, 70)} password=madeup99"),
        (None, generate_text(3, 70)),
    ]
    contaminated = [(10, f"{generate_text(10, 70)} {benchmark_item}")]
    duplicates = [
        (0, original),
        (20, original.upper()),
        (21, apply_random_edits(original, 0, 2)),
    ]
    low_quality = [
        (30, "spam " * 100),
        (31, generate_text(31, 80).replace(" ", " | ")),
        *enumerate(EDGE_CASE_TEXTS, 40),
    ]
    ids, texts = zip(*clean, *contaminated, *duplicates, *low_quality)
    docs = with_conflicting_columns(documents(spark, texts, ids))

    *filter_stages, (_, mix_stage) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), expected_rows in zip(
        filter_stages,
        [clean + contaminated + duplicates, clean + contaminated, clean, clean],
        strict=True,
    ):
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        assert collect_rows(result, "doc_id", "kept") == Counter(
            (doc_id, "own kept") for doc_id, _ in expected_rows
        )
        docs = result
    redacted_text = f"{generate_text(2, 70)} [REDACTED]"
    assert collect_rows(docs.where("doc_id = 2"), "text", "n_chars") == {
        (redacted_text, len(redacted_text)): 1
    }
    assert sum(
        row.words for row in mix_stage(spark, docs, str(tmp_path)).collect()
    ) == round(1.5 * (200 + 30_000 + 71))


def test_empty_input(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        write_parquet(Path(table.path(tmp_path)), table.schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
