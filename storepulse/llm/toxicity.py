"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word-level tags. When only document-level labels are available,
:func:`tag_from_document_labels` first infers which words explain those labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import RaggedArray, RollingHash, run_offsets, splitmix64_mix
from storepulse.llm.crf import LinearChainCrf
from storepulse.llm.documents import select_id_and_text
from storepulse.llm.sampling import SampleLimit, collect_stratified_sample
from storepulse.llm.tasks import Columns, map_texts, iter_chunks
from storepulse.llm.words import (
    SPANS_TYPE,
    Runs,
    normalize_characters,
    find_true_runs,
    to_span_array,
)

TRAINING_SAMPLE = SampleLimit(documents=4000, text_bytes=6 << 20)

_FEATURE_BITS = 21
_PREFIX_LENGTHS = (7, 6, 5, 4, 3)
_SUFFIX_LENGTH = 4
# The candidate toxicity cues are the word itself and its prefixes. They come first in each word's feature vector.
_CUES_PER_WORD = 1 + len(_PREFIX_LENGTHS)
_OCCURRENCES_PER_DOCUMENT = 3
_CLEAN_OCCURRENCE_PENALTY = 3
_EXPECTED_SPURIOUS_CUES = 0.02


@dataclass(frozen=True)
class _WordFeatures:
    """The words in a batch of texts, with their character spans and one row of feature hashes per word."""

    characters: RaggedArray
    places: Runs
    features: RaggedArray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE
) -> LinearChainCrf:
    """Train on a sample, capped by ``limit``, of the documents with a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels are ignored. A model trained without toxic examples detects nothing.
    """
    sample = collect_stratified_sample(
        docs,
        labels.select("doc_id", F.col("toxic").cast("boolean").alias("label")),
        limit,
    )
    features = RaggedArray.concatenate(
        [
            _extract_word_features(chunk["text"]).features
            for chunk in [sample[:0], *iter_chunks(sample)]
        ]
    )
    cues = features.with_values(features.values[:, :_CUES_PER_WORD])
    tags = tag_from_document_labels(cues, sample["label"].to_numpy())
    return LinearChainCrf.fit(_to_feature_indices(features), tags, 1 << _FEATURE_BITS)


def score_toxicity(
    docs: DataFrame, model: LinearChainCrf, threshold: float = 0.3
) -> DataFrame:
    """Return ``(doc_id, score, toxic_words, spans)`` for every row, including duplicates and null ids.

    ``score`` is the highest marginal probability that a word is toxic, so document length alone never increases it.
    ``toxic_words`` is the sum of the marginals. ``spans`` are the runs of words at or above ``threshold``, as code
    point offsets. Text that is null or has no words scores 0.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = _extract_word_features(batch["text"])
        marginals = model.marginals(_to_feature_indices(words.features))
        runs = find_true_runs(marginals.with_values(marginals.values >= threshold))
        spans = Runs(
            words.places.starts[runs.starts],
            words.places.ends[runs.ends - 1],
            runs.offsets,
        )
        scores = marginals.reduce(np.maximum)
        expected_counts = marginals.reduce(np.add)
        return (
            batch["doc_id"],
            scores,
            expected_counts,
            to_span_array(spans, words.characters),
        )

    return map_texts(
        select_id_and_text(docs),
        score_batch,
        f"doc_id bigint, score double, toxic_words double, spans {SPANS_TYPE}",
    )


def tag_from_document_labels(cues: RaggedArray, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word-level toxicity tags from document labels. ``cues`` has one row of 32-bit cue hashes per word.

    A cue is selected if it is more concentrated in toxic documents than chance would explain. Occurrences are
    deduplicated by context and capped per document, so words that merely co-occur with toxic ones, as in duplicated
    text, are not selected. Cue types are evaluated from most to least specific, each on only the words that earlier
    cues did not match.
    """
    occurrences = cues.where(_is_new_context(cues, is_toxic))
    toxic_fraction = is_toxic[occurrences.owners].sum() / max(
        1, len(occurrences.owners)
    )
    has_cue = np.zeros(len(cues.owners), bool)
    for cue_type in range(cues.values.shape[1]):
        postings, counts = np.unique(
            (occurrences.values[:, cue_type].astype(np.int64) << 32)
            | occurrences.owners,
            return_counts=True,
        )
        capped_counts = RaggedArray(
            np.minimum(counts, _OCCURRENCES_PER_DOCUMENT), run_offsets(postings >> 32)
        )
        total_counts = capped_counts.reduce(np.add)
        clean_counts = capped_counts.where(
            ~is_toxic[postings.astype(np.uint32)]
        ).reduce(np.add)
        support = total_counts - (1 + _CLEAN_OCCURRENCE_PENALTY) * clean_counts
        selected = (
            postings[capped_counts.offsets[:-1]][
                support >= _min_significant_support(total_counts, toxic_fraction)
            ]
            >> 32
        )
        has_cue |= np.isin(cues.values[:, cue_type], selected.astype(np.uint32))
        occurrences = occurrences.where(
            ~np.isin(occurrences.values[:, cue_type], selected.astype(np.uint32))
        )
    return has_cue & is_toxic[cues.owners]


def _is_new_context(cues: RaggedArray, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each (previous word, word, next word) context per document label."""
    positions = np.arange(len(cues.owners))
    contexts = (
        RollingHash(np.pad(cues.values[:, 0], 1)).between(positions, positions + 3)
        + is_toxic[cues.owners]
    )
    is_first = np.zeros(len(positions), bool)
    is_first[np.unique(contexts, return_index=True)[1]] = True
    return is_first


def _min_significant_support(total_counts: np.ndarray, toxic_fraction: float) -> int:
    """Return the minimum count at which few benign cues are expected to occur only in toxic documents by chance."""
    histogram = np.bincount(total_counts, minlength=1)
    expected_false_positives = np.cumsum(
        (histogram * toxic_fraction ** np.arange(len(histogram)))[::-1]
    )
    return max(
        _OCCURRENCES_PER_DOCUMENT + 1,
        np.count_nonzero(expected_false_positives > _EXPECTED_SPURIOUS_CUES),
    )


def _extract_word_features(texts: pa.Array) -> _WordFeatures:
    characters = normalize_characters(texts)
    word_spans = find_true_runs(characters.with_values(characters.values != 0))
    starts, ends = word_spans.starts, word_spans.ends
    prefixes = [
        (starts, np.minimum(starts + length, ends)) for length in _PREFIX_LENGTHS
    ]
    feature_spans = [
        (starts, ends),
        *prefixes,
        (np.maximum(ends - _SUFFIX_LENGTH, starts), ends),
    ]
    hasher = RollingHash(characters.values)
    features = np.empty((len(feature_spans), len(starts)), np.uint32)
    for feature_type, (span_starts, span_ends) in enumerate(feature_spans):
        is_whole_word = span_ends - span_starts == ends - starts
        features[feature_type] = splitmix64_mix(
            hasher.between(span_starts, span_ends) + 2 * feature_type + is_whole_word
        )
    return _WordFeatures(
        characters, word_spans, RaggedArray(features.T, word_spans.offsets)
    )


def _to_feature_indices(features: RaggedArray) -> RaggedArray:
    return features.with_values(features.values >> (32 - _FEATURE_BITS))
