"""Exact corpus word counts and the add-k smoothed unigram model built from them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import RaggedArray
from storepulse.llm.tasks import Columns, map_texts, iter_chunks
from storepulse.llm.words import is_word_byte
from storepulse.sources.storage import materialize

# End-of-text token. Words are never empty, so it cannot collide with a real word.
END_TOKEN = ""
SMOOTHING = 0.1

# Work is done once per distinct word in a chunk, so larger chunks than usual are more efficient.
CHUNK_BYTES = 16 << 20

_CANDIDATES_PER_SLOT = 100
_MAX_FREQUENT_WORD_LENGTH = 64

# Lowercases A-Z and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if is_word_byte(byte) else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class WordCounts:
    """A ``(word, count)`` table with its vocabulary size and total token count."""

    table: DataFrame
    distinct: int
    total: int

    @property
    def log_normaliser(self) -> float:
        """The log10 of the smoothed total, reserving probability mass for one out-of-vocabulary word."""
        return math.log10(self.total + SMOOTHING * (self.distinct + 1))

    def most_frequent(self, limit: int) -> pa.Table:
        """Return up to ``limit`` frequent words. Long words are excluded to bound the result size."""
        is_frequent = F.col("count") >= self.total / (_CANDIDATES_PER_SLOT * limit)
        candidates = self.table.where(
            is_frequent & (F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
        )
        return (
            candidates.orderBy(F.desc("count"), "word")
            .limit(limit)
            .toArrow()
            .combine_chunks()
        )


def tokenize_words(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[pa.Array, list[RaggedArray]]:
    """Return the vocabulary of a non-empty batch and the token IDs of each chunk from :func:`iter_chunks`.

    Texts are split on ASCII whitespace, and A-Z are lowercased.
    """
    token_arrays, text_lengths = [], []
    for chunk in iter_chunks(batch):
        # Keep each token's trailing space. Dropping only the extra spaces leaves long contiguous ranges to copy.
        texts = chunk["text"].cast(pa.string()).fill_null("")
        text_bytes = RaggedArray.from_binary(
            pc.binary_join_element_wise(texts, END_TOKEN, "", " ")
        )
        normalized = np.frombuffer(
            text_bytes.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        keep_mask = normalized != ord(" ")
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[text_bytes.offsets[1:] - 1] = True
        token_bytes = normalized[keep_mask]
        tokens = RaggedArray(
            token_bytes, np.append(0, np.flatnonzero(token_bytes == ord(" ")) + 1)
        )
        token_arrays.append(tokens.to_binary())
        text_lengths.append(
            np.diff(np.flatnonzero(tokens.lengths == len(END_TOKEN) + 1), prepend=-1)
        )
    encoded = pc.dictionary_encode(pa.chunked_array(token_arrays)).chunks
    token_ids = [
        RaggedArray.from_lengths(chunk.indices.to_numpy(), counts)
        for chunk, counts in zip(encoded, text_lengths)
    ]
    return pc.binary_slice(encoded[0].dictionary, 0, -1).view(pa.string()), token_ids


def count_words(texts: DataFrame) -> WordCounts:
    """Count the tokens in the ``text`` column. Chunks are pre-aggregated before the shuffle to avoid hot keys."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        vocabulary, token_ids = tokenize_words(batch)
        return vocabulary, np.bincount(RaggedArray.concatenate(token_ids).values)

    partial_counts = map_texts(
        texts.select("text"), count_tokens, "word string, count bigint", CHUNK_BYTES
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary_size, total_tokens = word_counts.agg(
        F.count("*"), F.sum("count")
    ).first()
    return WordCounts(word_counts, vocabulary_size, total_tokens or 0)
