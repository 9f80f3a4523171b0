"""Text scoring with a causal self-attention subword model, alongside a word-level unigram baseline.

Every subword has its own embedding. The output layer is a class-based hierarchical softmax (Mikolov et al., 2011): it
predicts a subword's frequency class and the subword within that class from the context. The classes, initial weights
and baseline come from exact counts over all training texts. Training runs on the executors with model averaging: in
each round, workers train local copies of the network on their own texts, and Spark averages the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import RaggedArray, to_list_array, run_offsets
from storepulse.llm.attention import FIRST_TOKEN, AttentionNetwork, Windows
from storepulse.llm.documents import select_id_and_text
from storepulse.llm.subwords import SubwordVocabulary
from storepulse.llm.tasks import Columns, map_batches, map_groups, map_texts
from storepulse.llm.word_counts import (
    END_TOKEN,
    CHUNK_BYTES,
    SMOOTHING,
    WordCounts,
    count_words,
    tokenize_words,
)
from storepulse.sources.storage import materialize

_SCORED = (
    "doc_id bigint, row_key bigint, n_tokens bigint, n_known bigint, log_counts double, "
    "n_subwords bigint, score double, rare_words array<string>"
)

# Workers emit weight deltas in blocks of this size and omit unchanged blocks.
_BLOCK = 16

# Number of frequent words whose subword ids are precomputed for all workers. Other words are encoded on demand.
_WORDS_SPELLED_AHEAD = 100_000

# Workers are batched into teams that share subword encoding and NumPy calls. This does not affect what each learns.
# Batching only applies as long as it leaves enough teams to distribute across tasks.
_TEAM_SIZE = 3
_LEAST_TEAMS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one training epoch, with the texts hash-partitioned into ``rounds`` rounds.

    Each worker gets about ``worker_words`` words per round, so the number of workers scales with the corpus.
    """

    rounds: int = 3
    worker_words: int = 200_000
    learning_rate: float = 0.02


@dataclass(frozen=True)
class Lexicon:
    """The symbol and frequency class of each subword, followed by those of the end-of-text token.

    Symbols are ordered by descending frequency. ``paths`` holds the tree path from each class root to its symbols.
    ``class_shares`` (class priors) and ``fork_odds`` (branch odds) are estimated from the counts.
    """

    symbols: np.ndarray
    classes: np.ndarray
    class_shares: np.ndarray
    paths: RaggedArray
    fork_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, network: AttentionNetwork) -> Self:
        """Split the subwords into classes of about equal probability mass and build a binary tree for each class."""
        if network.symbols != FIRST_TOKEN + len(counts):
            raise ValueError(
                f"this vocabulary needs a network of {FIRST_TOKEN + len(counts)} symbols"
            )
        probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        order = np.argsort(-probs, kind="stable")
        classes, start = np.empty(len(probs), np.int16), 0
        for n_left in range(network.classes, 0, -1):
            mass = np.cumsum(probs[order[start:]])
            size = (
                min(
                    np.searchsorted(mass, mass[-1] / n_left) + 1, len(mass) - n_left + 1
                )
                if n_left > 1
                else len(mass)
            )
            classes[order[start : start + size]] = network.classes - n_left
            start += size
        symbols = FIRST_TOKEN + np.argsort(order).astype(np.int32)
        return cls(
            symbols,
            classes,
            np.bincount(classes, probs),
            *_build_class_trees(probs[order], classes[order]),
        )

    def windows(self, network: AttentionNetwork, ids: RaggedArray) -> Windows:
        """Build the network's input windows from sequences of subword ids."""
        symbols = self.symbols.take(ids.values)
        classes = self.classes.take(ids.values)
        return network.windows(ids.with_values(symbols), classes, self.paths)


class SubwordEncoder:
    """Encodes tokens as subword ids, using a precomputed cache for ``cached_tokens``."""

    def __init__(self, subwords: SubwordVocabulary, cached_tokens: pa.Array):
        self._subwords = subwords
        self._known = cached_tokens
        self._spellings = _spellings(subwords, cached_tokens)

    def spell(self, tokens: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Return each token's subword ids and its cache index, which is null on a cache miss."""
        cache_idx = pc.index_in(tokens, self._known)
        uncached = _spellings(self._subwords, tokens.filter(cache_idx.is_null()))
        encodings = pc.replace_with_mask(
            self._spellings.take(cache_idx), cache_idx.is_null(), uncached
        )
        return RaggedArray.from_binary(encodings, np.int32), cache_idx


@dataclass(frozen=True)
class LanguageModel:
    """The fitted model returned by :func:`fit_language_model`."""

    words: WordCounts
    subwords: SubwordVocabulary
    lexicon: Lexicon
    network: AttentionNetwork
    weights: np.ndarray
    speller: SubwordEncoder


def fit_language_model(
    docs: DataFrame,
    subwords: SubwordVocabulary,
    network: AttentionNetwork | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit the model on all rows, including duplicates.

    Null text is treated as empty. An input with no rows gives a uniform distribution over subwords.
    """
    network = network or AttentionNetwork(symbols=FIRST_TOKEN + len(subwords) + 1)
    texts = select_id_and_text(docs)
    word_counts = count_words(texts)
    lexicon = Lexicon.from_counts(_count_subwords(word_counts, subwords), network)
    n_workers = max(
        1, math.ceil(word_counts.total / training.rounds / training.worker_words)
    )
    encoder = SubwordEncoder(
        subwords,
        word_counts.most_frequent(_WORDS_SPELLED_AHEAD)["word"].combine_chunks(),
    )

    weights = network.initial_weights(lexicon.class_shares, lexicon.fork_odds)
    for round_idx in range(training.rounds):
        model = LanguageModel(word_counts, subwords, lexicon, network, weights, encoder)
        lr = training.learning_rate * (1 - round_idx / training.rounds)
        weights = _train_round(
            model,
            _assign_texts_to_workers(texts, round_idx, training.rounds, n_workers),
            lr,
        )
    return LanguageModel(word_counts, subwords, lexicon, network, weights, encoder)


def score_texts(
    docs: DataFrame, model: LanguageModel, common_words: int = 300_000
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, n_subwords, score)`` for every input row.

    Duplicate rows and rows with a null id are included. Both scores are log10 probabilities of the text's words plus
    the end-of-text token, which is the only token of a null or blank text. ``n_known`` counts the tokens seen in
    training. Counts for the ``common_words`` most frequent words are shipped to every task and the remaining counts
    are joined in, so the result is exact for any vocabulary size.
    """
    lexicon = model.lexicon
    network = model.network
    weights = model.weights
    top_words, top_counts = (
        column.combine_chunks()
        for column in model.words.most_frequent(common_words).columns
    )
    encoder = SubwordEncoder(model.subwords, top_words)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        unique_tokens, chunks = tokenize_words(batch)
        encodings, cache_idx = encoder.spell(unique_tokens)
        counts = top_counts.take(cache_idx).fill_null(0).to_numpy()
        is_rare = counts == 0
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)

        def score_chunk(tokens: RaggedArray) -> Columns:
            rare_tokens = tokens.where(is_rare[tokens.values])
            ids = _expand_to_subwords(tokens, encodings)
            log_probs = network.log_probabilities(
                weights, lexicon.windows(network, ids)
            )
            return (
                pa.array(tokens.lengths),
                pa.array(tokens.lengths - rare_tokens.lengths),
                pa.array(tokens.with_values(log_counts[tokens.values]).reduce(np.add)),
                pa.array(ids.lengths),
                pa.array(ids.with_values(log_probs).reduce(np.add) / math.log(10)),
                to_list_array(
                    rare_tokens.offsets, unique_tokens.take(rare_tokens.values)
                ),
            )

        return (
            batch["doc_id"],
            batch["row_key"],
            *map(pa.concat_arrays, zip(*map(score_chunk, chunks))),
        )

    keyed = select_id_and_text(docs, F.xxhash64("text").alias("row_key"))
    scored = materialize(
        map_texts(keyed, score_batch, _SCORED, CHUNK_BYTES)
    ).withColumn("row", F.struct("doc_id", "row_key"))
    return scored.join(
        _aggregate_rare_words(scored, model.words), "row", "left"
    ).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (
            F.col("log_counts")
            + F.coalesce("rare_logs", F.lit(0.0))
            - F.col("n_tokens") * model.words.log_normaliser
        ).alias("base_score"),
        "n_subwords",
        "score",
    )


def _build_class_trees(
    probs: np.ndarray, classes: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Build a binary tree per class by repeatedly bisecting its ranked subwords by probability mass.

    Return each symbol's path and the branch odds of each internal node. A node's id is the first symbol in its
    branch 1, the less frequent side.
    """
    # Accumulate from the least frequent end so that the smallest probabilities are not lost to rounding.
    tail_mass = np.append(np.cumsum(probs[::-1])[::-1], 0)
    ranks = np.arange(len(probs))
    odds = np.ones(FIRST_TOKEN + len(probs))
    starts = np.searchsorted(classes, classes)
    ends = np.searchsorted(classes, classes, "right")
    levels = []
    while len(active_ranks := ranks[ends - starts > 1]):
        low = starts[active_ranks]
        high = ends[active_ranks]
        splits = np.searchsorted(
            -tail_mass, -(tail_mass[low] + tail_mass[high]) / 2
        ).clip(low + 1, high - 1)
        is_right = active_ranks >= splits
        odds[FIRST_TOKEN + splits] = (tail_mass[splits] - tail_mass[high]) / (
            tail_mass[low] - tail_mass[splits]
        )
        levels.append(np.full(len(odds), -1, np.int32))
        levels[-1][FIRST_TOKEN + active_ranks] = 2 * (FIRST_TOKEN + splits) + is_right
        starts[active_ranks], ends[active_ranks] = np.where(
            is_right, splits, low
        ), np.where(is_right, high, splits)
    branches = np.array(levels, np.int32).reshape(-1, len(odds)).T
    return (
        RaggedArray.from_lengths(branches[branches >= 0], (branches >= 0).sum(axis=1)),
        odds,
    )


def _aggregate_rare_words(scored: DataFrame, word_counts: WordCounts) -> DataFrame:
    deduped = scored.select("row", "rare_words").dropDuplicates(["row"])
    occurrences = deduped.select("row.*", F.explode("rare_words").alias("word")).join(
        word_counts.table, "word", "left"
    )
    totals = occurrences.groupBy("doc_id", "row_key").agg(
        F.count("count").alias("rare_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
    )
    return totals.select(
        F.struct("doc_id", "row_key").alias("row"), "rare_known", "rare_logs"
    )


def _spellings(subwords: SubwordVocabulary, tokens: pa.Array) -> pa.Array:
    """Encode each token as binary-packed subword ids. The end-of-text token gets the id ``len(subwords)``."""
    is_word = pc.not_equal(tokens, END_TOKEN)
    end_ids = pa.repeat(np.int32(len(subwords)).tobytes(), len(tokens))
    return pc.replace_with_mask(
        end_ids, is_word, subwords.spell(tokens.filter(is_word)).to_binary()
    )


def _expand_to_subwords(tokens: RaggedArray, encodings: RaggedArray) -> RaggedArray:
    ids = encodings.take(tokens.values)
    return RaggedArray(ids.values, ids.offsets[tokens.offsets])


def _count_subwords(word_counts: WordCounts, subwords: SubwordVocabulary) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        encodings = RaggedArray.from_binary(
            _spellings(subwords, batch["word"]), np.int32
        )
        totals = np.zeros(len(subwords) + 1, np.int64)
        np.add.at(totals, encodings.values, batch["count"].to_numpy()[encodings.owners])
        yield np.flatnonzero(totals), totals[totals > 0]

    totals = (
        map_batches(word_counts.table, count_batch, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(len(subwords) + 1, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _assign_texts_to_workers(
    texts: DataFrame, turn: int, rounds: int, n_workers: int
) -> DataFrame:
    """Return ``(text, worker, team)`` for each row in round ``turn``, salting duplicates to spread them over workers."""
    round_texts = texts.withColumn("lot", F.xxhash64("doc_id", "text")).where(
        F.pmod("lot", F.lit(rounds)) == turn
    )
    salted = (
        round_texts.groupBy("lot", "text")
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    assignments = salted.select(
        "text", F.pmod(F.xxhash64("lot", "copy"), F.lit(n_workers)).alias("worker")
    )
    return assignments.withColumn(
        "team", F.col("worker") % max(_LEAST_TEAMS, math.ceil(n_workers / _TEAM_SIZE))
    )


def _iter_worker_subword_ids(
    group: pa.Table, encoder: SubwordEncoder
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield each worker in a team with the subword ids of its texts, sorted by text."""
    group = group.sort_by([("worker", "ascending"), ("text", "ascending")])
    (unique_tokens, chunks), workers = tokenize_words(group), group["worker"].to_numpy()
    encodings, _ = encoder.spell(unique_tokens)
    ids = RaggedArray.concatenate(
        [_expand_to_subwords(tokens, encodings) for tokens in chunks]
    )
    for start, end in pairwise(run_offsets(workers)):
        worker_ids = ids.values[ids.offsets[start] : ids.offsets[end]]
        yield int(workers[start]), RaggedArray.from_lengths(
            worker_ids, ids.lengths[start:end]
        )


def _compute_block_deltas(
    weights: np.ndarray, updated: np.ndarray, n_tokens: int
) -> Columns:
    """Return a worker's changed block ids, its token count, and each block's deltas scaled by that count."""
    changed = np.flatnonzero(updated != weights)
    # Every worker emits block 0, so summing that block gives the total token count.
    is_emitted = np.zeros(math.ceil(len(weights) / _BLOCK), bool)
    is_emitted[0] = is_emitted[changed // _BLOCK] = True
    blocks = np.flatnonzero(is_emitted)
    # The last block may extend past the end of the weights. Its padding values are never used.
    indices = np.minimum(blocks * _BLOCK + np.arange(_BLOCK)[:, None], len(weights) - 1)
    return (
        blocks,
        np.full(len(blocks), n_tokens),
        *((updated.take(indices) - weights.take(indices)) * n_tokens),
    )


def _train_round(
    model: LanguageModel, assignments: DataFrame, learning_rate: float
) -> np.ndarray:
    """Run one training round and return the average of the workers' weights, weighted by token count."""
    encoder = model.speller
    lexicon = model.lexicon
    network = model.network
    weights = model.weights

    def train_group(group: pa.Table) -> Columns:
        windows = {
            worker: lexicon.windows(network, ids)
            for worker, ids in _iter_worker_subword_ids(group, encoder)
        }
        worker_deltas = [
            _compute_block_deltas(
                weights, updated, int(np.count_nonzero(worker_windows.scored))
            )
            for worker_windows, updated in zip(
                windows.values(), network.train_copies(weights, windows, learning_rate)
            )
        ]
        return [np.concatenate(column) for column in zip(*worker_deltas)]

    delta_cols = [f"change_{i}" for i in range(_BLOCK)]
    schema = ", ".join(
        ["block bigint", "tokens bigint", *(f"{name} float" for name in delta_cols)]
    )
    sums = (F.sum(name).alias(name) for name in ("tokens", *delta_cols))
    totals = (
        map_groups(assignments, ["team"], train_group, schema)
        .groupBy("block")
        .agg(*sums)
        .toArrow()
        .sort_by("block")
    )
    if not len(totals):
        return weights
    deltas = np.zeros((math.ceil(len(weights) / _BLOCK), _BLOCK))
    deltas[totals["block"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in delta_cols]
    )
    return (
        weights + deltas.ravel()[: len(weights)] / totals["tokens"][0].as_py()
    ).astype(weights.dtype)
