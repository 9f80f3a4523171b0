"""Language identification: classifiers over character n-grams predict the bits of each language's codeword."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import RaggedArray, run_offsets
from storepulse.llm.documents import select_id_and_text
from storepulse.llm.output_codes import SPARSE_ENTRY_DTYPE, OutputCodeClassifier
from storepulse.llm.sampling import SampleLimit, collect_stratified_sample
from storepulse.llm.tasks import Columns, map_texts, iter_chunks
from storepulse.llm.words import normalize_characters

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleLimit(documents=4000, text_bytes=2 << 20)

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NGRAM_HASH_BASE = 0x9E3779B1
# Split training texts into short passages so the classifiers also learn to handle inputs of only a few words.
_PASSAGE_PATTERN = re.compile(r"\S.{0,80}\S{0,20}", re.DOTALL)
_RESULT_SCHEMA = "doc_id bigint, lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the sorted language labels and their classifier, which is ``None`` if there are no labels."""

    languages: tuple[str, ...]
    classifier: OutputCodeClassifier | None


def fit_language_id(
    docs: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE
) -> LanguageIdentifier:
    """Fit on a stratified sample, capped by ``sample_limit``, of the documents that have a ``text`` and a ``lang``."""
    sample = collect_stratified_sample(
        docs,
        docs.select("doc_id", F.col("lang").cast("string").alias("label")),
        sample_limit,
    )
    passages = [
        (passage, row["label"])
        for row in sample.to_pylist()
        for passage in _PASSAGE_PATTERN.findall(row["text"])
    ]
    if not passages:
        return LanguageIdentifier((), None)
    texts, labels = zip(*passages)
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    vectors = RaggedArray.concatenate(
        [
            _vectorize_ngrams(chunk["text"])
            for chunk in iter_chunks(pa.table({"text": texts}))
        ]
    )
    classifier = OutputCodeClassifier.fit(
        vectors, classes, len(languages), 1 << _FEATURE_BITS
    )
    return LanguageIdentifier(tuple(languages), classifier)


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, min_margin: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, ambiguous)`` for every row, including duplicates and rows with a null id.

    ``score`` is the probability of the nearest codeword, and the text is ``ambiguous`` if its margin over the
    runner-up is below ``min_margin``. Ties go to the first language in sorted order. A text that is null or has no
    letters is labelled ``und`` and ambiguous with a score of 0, as is every text if the model has no languages.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        probs = np.zeros((len(batch), len(labels) + 1))
        if model.classifier:
            probs[:, : len(model.languages)] = model.classifier.probabilities(
                _vectorize_ngrams(batch["text"])
            )
        probs[~batch["has_letter"].to_numpy(zero_copy_only=False)] = 0
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        predicted = np.where(best > 0, probs.argmax(axis=1), len(model.languages))
        return (
            batch["doc_id"],
            labels.take(predicted),
            best,
            (best - second_best < min_margin) | (best == 0),
        )

    has_letter = F.coalesce(F.col("text").rlike(_LETTER_PATTERN), F.lit(False))
    return map_texts(
        select_id_and_text(docs, has_letter.alias("has_letter")),
        predict_batch,
        _RESULT_SCHEMA,
    )


def _vectorize_ngrams(texts: pa.Array) -> RaggedArray:
    """Return unit-length sparse vectors holding the square roots of the relative frequencies of hashed n-grams."""
    characters = normalize_characters(
        pa.array([f" {text or ''} " for text in texts.to_pylist()])
    )
    key_type = np.min_scalar_type(len(characters) << _FEATURE_BITS)
    row_keys = np.repeat(
        np.arange(len(characters), dtype=key_type) << _FEATURE_BITS, characters.lengths
    )
    hashes = np.zeros(len(row_keys) + 1, np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + characters.values[offset:] + 1) * _NGRAM_HASH_BASE
        within_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append((row_keys[offset:] | (hashes >> (32 - _FEATURE_BITS)))[within_text])
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    distinct_keys = keys[runs[:-1]]
    counts = RaggedArray(
        np.diff(runs),
        np.searchsorted(distinct_keys >> _FEATURE_BITS, np.arange(len(characters) + 1)),
    )
    entries = np.empty(len(distinct_keys), SPARSE_ENTRY_DTYPE)
    entries["index"] = distinct_keys & ((1 << _FEATURE_BITS) - 1)
    entries["value"] = np.sqrt(
        counts.values / np.repeat(counts.reduce(np.add), counts.lengths)
    )
    return counts.with_values(entries)
