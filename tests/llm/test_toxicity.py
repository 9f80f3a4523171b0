"""Tests for the CRF against brute-force enumeration of tag sequences, and toxicity scoring on held-out documents."""

from itertools import product

import numpy as np
import pytest

from storepulse.llm import queries
from storepulse.llm.arrays import RaggedArray
from storepulse.llm.crf import LinearChainCrf
from storepulse.llm.documents import LABELS
from storepulse.llm.sampling import SampleLimit, collect_stratified_sample
from storepulse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

# Made-up insults.
INSULTS = ["grumpfox", "quaxhead", "jibwit"]
BENIGN_WORD = "xylophone"


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} {INSULTS[seed % 3]} {generate_text(-seed, 20)} {INSULTS[(seed + 1) % 3]} {generate_text(seed + 0.5, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = f"{make_toxic_text(999)} {generate_text('before', 3)} {BENIGN_WORD} {generate_text('after', 3)}"
    toxic = [make_toxic_text(seed) for seed in range(60)] + [
        f"{duplicated_text} {apply_random_edits('a b', seed, 1)}" for seed in range(40)
    ]
    clean = [generate_text(f"clean {seed}", 50) for seed in range(300)]
    rows = [(row, None, int(row < len(toxic))) for row in range(len(toxic + clean))]
    labels = make_df(
        spark,
        LABELS.schema,
        [*rows, rows[0], (400, 1, None), (401, 1, 1), (None, 1, 1), (9999, 1, 1)],
    )
    return fit_toxicity(
        with_conflicting_columns(documents(spark, toxic + clean + EDGE_CASE_TEXTS)),
        labels,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LinearChainCrf(rng.normal(size=9).astype(np.float32), rng.normal(size=(2, 2)))
    features = RaggedArray.from_lengths(
        rng.integers(0, 9, (17, 2)), [0, 1, 7, 0, 2, 4, 3]
    )
    marginals = crf.marginals(features)
    for row in np.flatnonzero(features.lengths):
        tags = np.array(list(product((0, 1), repeat=len(features[row]))))
        previous_tags = np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        potentials = np.exp(
            tags @ crf.weights[features[row]].sum(axis=1)
            + crf.transitions[previous_tags, tags].sum(axis=1)
        )
        assert marginals[row] == pytest.approx(
            potentials @ tags / potentials.sum(), abs=1e-6
        )


def test_transitions_propagate_tags_to_uninformative_tokens():
    features = RaggedArray.from_lengths(
        np.array([0, 2, 2, 1, 2, 2] * 50)[:, None], [3] * 100
    )
    crf = LinearChainCrf.fit(
        features, np.array([0, 0, 0, 1, 1, 1] * 50, bool), n_features=3
    )
    assert (crf.marginals(features).values[:6] > 0.5).tolist() == [False] * 3 + [
        True
    ] * 3


def test_spans_match_insult_offsets(spark, model):
    texts = [
        f"😀 É {generate_text(1, 9)}, Grumpfox! {generate_text(2, 9)} jibwit",
        f"{generate_text('long', 60_000)} quaxhead.",
    ]
    scored = index_by_doc_id(score_toxicity(documents(spark, texts), model))
    assert [
        [text[start:end] for start, end in scored[row].spans]
        for row, text in enumerate(texts)
    ] == [
        ["Grumpfox", "jibwit"],
        ["quaxhead"],
    ]
    assert all(0.5 < row.score <= 1 for row in scored.values())


def test_clean_and_edge_case_rows_score_low(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        f"{generate_text(3, 9)} {BENIGN_WORD}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, *[7] * (len(texts) - 1)])
    )
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(texts) and all(
        0 <= row.score < 0.3 and not row.spans for row in scored
    )


def test_empty_input(spark, model):
    untrained_model = fit_toxicity(
        documents(spark, []), make_df(spark, LABELS.schema, [])
    )
    assert (
        score_toxicity(documents(spark, [make_toxic_text(1)]), untrained_model)
        .first()
        .score
        < 0.3
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = documents(spark, [f"{row:010}" for row in range(500)])
    labels = make_df(
        spark, "doc_id bigint, label int", [(row, int(row < 40)) for row in range(500)]
    )
    sample = collect_stratified_sample(
        docs, labels, SampleLimit(documents=60, text_bytes=400)
    )
    assert sorted(sample["label"].to_pylist()) == [0] * 20 + [1] * 20
    assert sample == collect_stratified_sample(
        docs.repartition(5), labels, SampleLimit(documents=60, text_bytes=400)
    )


def test_held_out_recall_and_precision(spark, large_sample_dir):
    labelled_df = queries.toxicity(spark, large_sample_dir).join(
        LABELS.read(spark, large_sample_dir), "doc_id"
    )
    y_true, y_pred = np.array(
        labelled_df.where("held_out").select("toxic", "predicted").collect(), bool
    ).T
    assert y_pred[y_true].mean() > 0.85 and y_true[y_pred].mean() > 0.8
