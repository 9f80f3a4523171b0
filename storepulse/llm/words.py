"""Word tokenization, as Spark expressions and as vectorized functions over a batch of texts within a task."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.llm.arrays import RaggedArray, RollingHash, expand_ranges, to_list_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Runs:
    """Index ranges into a batch's flattened values. The runs of row ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_true_runs(mask: RaggedArray) -> Runs:
    """Find the maximal runs of true values within each row."""
    flat_mask = mask.values
    is_boundary = np.ones(len(flat_mask) + 1, bool)
    is_boundary[1:-1] = flat_mask[1:] != flat_mask[:-1]
    is_boundary[mask.offsets] = True
    starts = np.flatnonzero(flat_mask & is_boundary[:-1])
    return Runs(
        starts,
        np.flatnonzero(flat_mask & is_boundary[1:]) + 1,
        np.searchsorted(starts, mask.offsets),
    )


def to_span_array(runs: Runs, rows: RaggedArray) -> pa.Array:
    """Convert runs to a :data:`SPANS_TYPE` column, with positions relative to the start of each row."""
    row_starts = np.repeat(rows.offsets[:-1], np.diff(runs.offsets))
    spans = pa.StructArray.from_arrays(
        [runs.starts - row_starts, runs.ends - row_starts], ["start", "end"]
    )
    return to_list_array(runs.offsets, spans)


def is_word_byte(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are part of a word, as defined by :func:`split_words`."""
    return (utf8_bytes != 0x20) & ((utf8_bytes < 0x09) | (utf8_bytes > 0x0D))


def to_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, with A-Z lowercased."""
    text_bytes = RaggedArray.from_binary(texts)
    return text_bytes.with_values(
        np.frombuffer(text_bytes.values.tobytes().lower(), np.uint8)
    )


def normalize_characters(texts: pa.Array) -> RaggedArray:
    """Return each text's code points, with Unicode alphanumerics lowercased and all others set to zero."""
    strings = [text or "" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return RaggedArray.from_lengths(
        _build_case_folding_table().take(code_points), [len(text) for text in strings]
    )


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each word, as defined by :func:`split_words`, after lowercasing A-Z."""
    text_bytes = to_lowercase_bytes(texts)
    return _hash_words(text_bytes, is_word_byte(text_bytes.values))


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash each run of alphanumeric characters, ignoring case and the punctuation between runs."""
    characters = normalize_characters(texts)
    return _hash_words(characters, characters.values != 0)


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each shingle of ``size`` consecutive words. Shorter rows yield one shingle, and empty rows yield none."""
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.lengths, size), counts)
    return RaggedArray.from_lengths(
        RollingHash(words.values).between(starts, ends), counts
    )


def _hash_words(symbols: RaggedArray, word_mask: np.ndarray) -> RaggedArray:
    words = find_true_runs(symbols.with_values(word_mask))
    return RaggedArray(
        RollingHash(symbols.values).between(words.starts, words.ends), words.offsets
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(np.strings.isalnum(characters), code_points, 0)
    uppercase = np.flatnonzero(np.strings.isupper(characters) & (table != 0))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
