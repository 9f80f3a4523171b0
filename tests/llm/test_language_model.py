"""Tests for the attention network's numerics, exact word counts, and scoring of held-out texts."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import language_model, queries
from storepulse.llm.arrays import RaggedArray
from storepulse.llm.attention import FIRST_TOKEN, AttentionNetwork
from storepulse.llm.language_model import (
    Lexicon,
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from storepulse.llm.subwords import SubwordVocabulary
from storepulse.llm.tasks import map_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TINY_NETWORK = AttentionNetwork(symbols=12, classes=4, width=3, hidden=5, stride=4)


def make_random_weights(network: AttentionNetwork = TINY_NETWORK) -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(network.initial_weights(np.full(4, 0.25)))
    )


def windows(*sequences: list):
    tokens = RaggedArray.from_lengths(
        np.concatenate(sequences), list(map(len, sequences))
    )
    return TINY_NETWORK.windows(
        tokens.with_values(tokens.values + FIRST_TOKEN),
        tokens.values % TINY_NETWORK.classes,
    )


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def assert_unigram_scores(scored: dict, texts: dict, training_texts: list) -> None:
    counts = Counter(token for text in training_texts for token in tokenize(text))
    normaliser = counts.total() + 0.1 * (len(counts) + 1)
    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        tokens = tokenize(texts[doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / normaliser) for token in tokens)
        )
        assert -math.inf < row.score < 0


def test_gradient_matches_finite_differences():
    weights = make_random_weights()
    batch = windows([1, 2, 3, 4, 5, 6, 7, 8, 9, 0], [3], [5, 5, 1, 2, 7])
    for direction in np.random.default_rng(1).normal(size=(20, len(weights))):
        loss_plus, loss_minus = (
            -TINY_NETWORK.log_probabilities(weights + step * direction, batch).mean()
            for step in (1e-3, -1e-3)
        )
        assert TINY_NETWORK.gradient(weights, batch) @ direction == pytest.approx(
            (loss_plus - loss_minus) / 2e-3, rel=0.02, abs=0.02
        )


def test_each_token_is_scored_once_with_causal_context():
    weights = make_random_weights()
    tokens = [1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 1, 2, 3]
    baseline = TINY_NETWORK.log_probabilities(weights, windows(tokens))
    assert len(baseline) == len(tokens)
    assert TINY_NETWORK.log_probabilities(weights, windows([7] * 6, tokens, [2]))[
        6:-1
    ] == pytest.approx(baseline)
    assert TINY_NETWORK.log_probabilities(weights, windows([*tokens[:6], 0, 0, 0]))[
        :6
    ] == pytest.approx(baseline[:6])
    perturbed = TINY_NETWORK.log_probabilities(weights, windows([1, 9, *tokens[2:]]))
    assert perturbed[4:8] != pytest.approx(baseline[4:8]) and perturbed[
        8:
    ] == pytest.approx(baseline[8:])


def test_next_subword_probabilities_sum_to_one():
    network = replace(TINY_NETWORK, symbols=FIRST_TOKEN + 30)
    lexicon = Lexicon.from_counts(np.arange(30) ** 3, network)
    ids = RaggedArray.from_lengths(
        np.array([[4, 29, 17, 8, 1, last_id] for last_id in range(30)]).ravel(),
        [6] * 30,
    )
    log_probs = network.log_probabilities(
        make_random_weights(network), lexicon.windows(network, ids)
    )
    assert np.exp(log_probs[5::6]).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_network_predicts_smoothed_unigram_distribution():
    counts = np.arange(10) ** 3
    lexicon = Lexicon.from_counts(counts, TINY_NETWORK)
    weights = TINY_NETWORK.initial_weights(lexicon.class_shares, lexicon.fork_odds)
    log_probs = TINY_NETWORK.log_probabilities(
        weights,
        lexicon.windows(TINY_NETWORK, RaggedArray.from_lengths(np.arange(10), [10])),
    )
    assert np.exp(log_probs) == pytest.approx(
        (counts + 0.1) / (counts + 0.1).sum(), rel=1e-4
    )


def test_within_class_gradient_matches_finite_differences():
    lexicon = Lexicon.from_counts(np.arange(10) ** 3, TINY_NETWORK)
    weights = make_random_weights()
    batch = lexicon.windows(
        TINY_NETWORK, RaggedArray.from_lengths(np.arange(16) * 3 % 10, [10, 1, 5])
    )
    for direction in np.random.default_rng(1).normal(size=(20, len(weights))):
        loss_plus, loss_minus = (
            -TINY_NETWORK.log_probabilities(weights + step * direction, batch).mean()
            for step in (1e-3, -1e-3)
        )
        assert TINY_NETWORK.gradient(weights, batch) @ direction == pytest.approx(
            (loss_plus - loss_minus) / 2e-3, rel=0.02, abs=0.02
        )


def test_training_matches_reference_adam_updates():
    network = replace(TINY_NETWORK, width=4, hidden=6)
    lexicon = Lexicon.from_counts(np.arange(10) ** 3, network)
    weights = make_random_weights(network)
    train_data = lexicon.windows(
        network,
        RaggedArray.from_lengths(
            np.random.default_rng(2).integers(0, 10, 665), [7] * 95
        ),
    )
    order, expected, first_moment, second_moment = (
        np.random.default_rng(3).permutation(len(train_data.symbols)),
        weights.copy(),
        0,
        0,
    )
    for step, rows in enumerate(np.split(order, [64, 128]), 1):
        batch = [train_data.take([row]) for row in rows]
        token_counts = [window.scored.sum() for window in batch]
        gradient = np.average(
            [network.gradient(expected, window) for window in batch],
            axis=0,
            weights=token_counts,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.02
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
    assert network.train(
        weights, train_data, learning_rate=0.02, seed=3
    ) == pytest.approx(expected)


def test_training_step_peak_memory_is_bounded():
    network = AttentionNetwork(symbols=FIRST_TOKEN + 256)
    lexicon = Lexicon.from_counts(np.ones(256), network)
    weights = network.initial_weights(lexicon.class_shares, lexicon.fork_odds)
    batch = lexicon.windows(
        network, RaggedArray.from_lengths(np.arange(1024) % 256, [1024])
    )
    tracemalloc.start()
    try:
        network.gradient(weights, batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2_400_000


def test_batched_replica_training_matches_individual_training():
    lexicon = Lexicon.from_counts(np.arange(10) ** 3, TINY_NETWORK)
    weights = make_random_weights()
    rng = np.random.default_rng(4)
    shards_by_seed = {
        seed: lexicon.windows(
            TINY_NETWORK,
            RaggedArray.from_lengths(
                rng.integers(0, 10, 7 * num_texts), [7] * num_texts
            ),
        )
        for seed, num_texts in {5: 32, 0: 150, 9: 1, 2: 70}.items()
    }
    for (seed, shard), replica_weights in zip(
        shards_by_seed.items(),
        TINY_NETWORK.train_copies(weights, shards_by_seed, 0.02),
        strict=True,
    ):
        assert replica_weights == pytest.approx(
            TINY_NETWORK.train(weights, shard, 0.02, seed)
        )


def test_extreme_logits_are_bounded():
    weights = 8 * make_random_weights().astype(np.float32)
    batch = windows([1, 2, 3, 4, 5, 6, 7, 8, 9, 0] * 5)
    assert (
        -80 - math.log(TINY_NETWORK.classes)
        < TINY_NETWORK.log_probabilities(weights, batch).min()
        < -79
    )
    assert np.isfinite(TINY_NETWORK.gradient(weights, batch)).all()


def test_grouping_workers_does_not_change_weights(spark, monkeypatch):
    docs = documents(spark, [generate_text(str(seed), 20) for seed in range(600)])
    group_counts = []

    def spy_map_groups(df, keys, func, schema):
        group_counts.append(df.select(*keys).distinct().count())
        return map_groups(df, keys, func, schema)

    def fit_weights() -> np.ndarray:
        return fit_language_model(
            docs,
            SubwordVocabulary(),
            training=TrainingConfig(rounds=1, worker_words=180),
        ).weights

    monkeypatch.setattr(language_model, "map_groups", spy_map_groups)
    grouped_weights = fit_weights()
    assert group_counts == [32]
    monkeypatch.setattr(language_model, "_TEAM_SIZE", 1)
    assert np.allclose(
        grouped_weights, fit_weights(), rtol=0, atol=1e-6
    ) and group_counts == [32, 70]


def test_frequent_words_use_cached_encodings(spark, monkeypatch):
    model = fit_language_model(
        documents(spark, ["the cat sat", "the dog ran"]), SubwordVocabulary()
    )
    tokens = pa.array(["cat", "unheard", "", "the", "日本語"])
    encoded_words = []
    original_spell = SubwordVocabulary.spell
    expected = language_model._spellings(model.subwords, tokens)

    def spy_spell(subwords, words):
        encoded_words.extend(words.to_pylist())
        return original_spell(subwords, words)

    monkeypatch.setattr(SubwordVocabulary, "spell", spy_spell)
    encodings, _ = model.speller.spell(tokens)
    assert encodings.to_binary() == expected and encoded_words == ["unheard", "日本語"]


def test_context_distinguishes_subwords_in_same_class(spark):
    model = fit_language_model(documents(spark, []), SubwordVocabulary())
    lexicon, network = model.lexicon, model.network
    a, b, c, d = np.flatnonzero(lexicon.classes == network.classes - 1)[-4:]

    def make_windows(ids: list):
        return lexicon.windows(
            network, RaggedArray.from_lengths(np.array(ids), [len(ids)])
        )

    weights = network.train(
        model.weights, make_windows([a, b, c, d] * 10_000), learning_rate=0.02, seed=0
    )
    seen_score, swapped_score = (
        network.log_probabilities(weights, make_windows(ids)).sum()
        for ids in ([a, b, c, d], [a, d, c, b])
    )
    assert seen_score > swapped_score + 5
    assert len(set(lexicon.symbols)) == len(model.subwords) + 1


def test_batch_encoding_matches_per_word_encoding():
    subwords = SubwordVocabulary()
    words = ["a", "don't", "日本語😀", " ", "x" * 5000, "<|endoftext|>", "\x00", "1,5"]
    batched = subwords.spell(pa.array(words))
    per_word = [subwords.spell(pa.array([word])) for word in words]
    assert [batched[row].tolist() for row in range(len(batched))] == [
        encoded[0].tolist() for encoded in per_word
    ]


def test_merges_are_limited_to_64_character_runs():
    subwords = SubwordVocabulary()
    words = pa.array(
        [
            (run * 130)[:size]
            for run in ("tion", "é", "12", "=", "a1-")
            for size in (1, 32, 64, 65, 130)
        ]
    )
    expected = subwords._merge(
        words, r" ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}"
    )
    assert subwords.spell(words).to_binary() == expected
    assert len(subwords.spell(words[:0])) == 0


def test_learns_word_order_and_counts_edge_case_rows(spark):
    phrases = [
        "the cat sat down",
        "a dog ran off",
        "my bird flew home",
        "our fish swam away",
    ]
    training_texts = [
        " ".join(random.Random(seed).choices(phrases, k=100)) for seed in range(300)
    ] + EDGE_CASE_TEXTS * 2
    model = fit_language_model(
        documents(spark, training_texts),
        SubwordVocabulary(),
        training=TrainingConfig(worker_words=20_000),
    )
    fluent_text = " ".join(phrases * 5)
    texts = [
        fluent_text,
        " ".join(reversed(fluent_text.split())),
        generate_text("long", 30_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scored = index_by_doc_id(score_texts(docs, model, common_words=5))
    assert_unigram_scores(scored, dict(enumerate(texts)), training_texts)
    assert (
        scored[0].score > 0.5 * scored[0].base_score
        and scored[1].score < scored[1].base_score
    )

    duplicate_rows = score_texts(
        documents(spark, [fluent_text] * 3 + ["one"], ids=[None, 4, 4, 4]),
        model,
        common_words=5,
    ).collect()
    assert sorted(row.base_score for row in duplicate_rows) == pytest.approx(
        [scored[0].base_score] * 3 + [scored[6].base_score]
    )


def test_trains_on_each_row_of_large_corpus_once(spark, monkeypatch):
    texts = [f"text{index}" + " a b" * 1000 for index in range(600)] + [
        "one row, many times"
    ] * 200
    training_rows = []

    def fake_train_round(model, training_df, learning_rate):
        training_rows.extend(training_df.collect())
        return model.weights

    monkeypatch.setattr(language_model, "_train_round", fake_train_round)
    fit_language_model(
        documents(spark, texts, ids=[*range(600), *[None] * 200]), SubwordVocabulary()
    )
    assert len(training_rows) == len(texts)
    assert Counter(row.text for row in training_rows) == Counter(texts)
    assert len({row.worker for row in training_rows if row.text == texts[-1]}) > 1


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), SubwordVocabulary())
    assert_unigram_scores(
        index_by_doc_id(score_texts(documents(spark, ["a b"]), model)), {0: "a b"}, []
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_model_scores_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    training_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    scored = index_by_doc_id(queries.model_scores(spark, sample_dir))
    assert_unigram_scores(scored, texts, [texts[doc_id] for doc_id in training_ids])
    assert {
        doc_id for doc_id, row in scored.items() if not row.held_out
    } == training_ids
    assert {row.train_tokens for row in scored.values()} == {
        sum(len(tokenize(texts[doc_id])) for doc_id in training_ids)
    }
