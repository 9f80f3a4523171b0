"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A phrase ends with a trigger string, and the
next phrase starts inside that trigger. No phrase suffix that contains a complete trigger is a prefix of another. Text
suffixes can therefore be sorted by their phrase suffixes, with ties broken by the parse suffixes that follow. Only
the first ``depth`` bytes of each suffix are compared.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from storepulse.llm.arrays import RaggedArray, expand_ranges

_NGRAM_BYTES = 4
_NGRAM_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class Phrases:
    """Phrase occurrences in a batch of texts. Each covers ``counts`` consecutive suffixes beginning at ``starts``."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    triggers: np.ndarray

    def take(self, selector: np.ndarray) -> "Phrases":
        """Return the occurrences selected by an index array or boolean mask."""
        return Phrases(
            self.rows[selector],
            self.starts[selector],
            self.counts[selector],
            self.triggers[selector],
        )

    def split(self, mask: np.ndarray) -> tuple["Phrases", np.ndarray]:
        """Expand occurrences where ``mask`` is true into one per suffix. Also return each result's source index."""
        n_parts = np.where(mask, self.counts, 1)
        source_indices = np.repeat(np.arange(len(n_parts)), n_parts)
        counts = (self.counts // n_parts)[source_indices]
        return (
            Phrases(
                self.rows[source_indices],
                expand_ranges(self.starts, n_parts),
                counts,
                self.triggers[source_indices],
            ),
            source_indices,
        )


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser that guarantees a complete trigger in every window of ``depth`` bytes.

    A string is a trigger if its first or last four-byte n-gram has the minimum rolling hash (a closed syncmer; Edgar,
    2021). Like the usual hash-modulo test, this depends only on the string itself, but it also bounds the distance
    between triggers.
    """

    depth: int

    def __post_init__(self) -> None:
        if not 2 * _NGRAM_BYTES <= self.depth <= 500:
            raise ValueError("the length of a repeat must be between 8 and 500 bytes")

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length that still guarantees a trigger in every window of ``depth`` bytes."""
        return (self.depth + _NGRAM_BYTES + 1) // 2

    def parse(self, texts: RaggedArray) -> Phrases:
        """Split each text into phrases. Every suffix of at least ``depth`` bytes belongs to exactly one phrase."""
        triggers = self._trigger_positions(texts.values)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(triggers, texts.offsets))
        )
        starts = np.maximum(
            np.concatenate([[0], triggers + 1])[:-1], texts.offsets[rows]
        )
        counts = np.minimum(triggers, texts.offsets[rows + 1] - self.depth) - starts + 1
        return Phrases(rows, starts, counts, triggers).take(counts > 0)

    def suffix_keys(
        self, excerpts: RaggedArray, trigger_offsets: np.ndarray
    ) -> RaggedArray:
        """Return integer sort keys that order the suffixes of phrase occurrences by their first ``depth`` bytes.

        Each excerpt spans from the start of an occurrence's first suffix to ``depth`` bytes past the start of its
        last. ``trigger_offsets`` gives the trigger's byte offset within each excerpt. Keys are not hashed, so equal
        keys imply equal bytes.
        """
        padded = np.zeros((len(excerpts), 2 * self.depth), np.uint8)
        # UTF-8 never contains byte 255, so adding one safely reserves zero for padding.
        padded[np.arange(2 * self.depth) < excerpts.lengths[:, None]] = (
            excerpts.values + 1
        )
        phrase_ids, dictionary_ranks = self._dictionary_order(padded, trigger_offsets)
        parse_ranks, parse_intervals = self._parse_order(padded, trigger_offsets)

        suffix_counts = excerpts.lengths - self.depth + 1
        suffix_offsets = RaggedArray.from_lengths(
            expand_ranges(np.zeros_like(suffix_counts), suffix_counts), suffix_counts
        )
        excerpt_indices = suffix_offsets.owners
        phrase_keys = dictionary_ranks.values[
            dictionary_ranks.offsets[phrase_ids][excerpt_indices]
            + suffix_offsets.values
        ]
        parse_keys = parse_intervals[
            parse_ranks[excerpt_indices],
            trigger_offsets[excerpt_indices] - suffix_offsets.values,
        ]
        return suffix_offsets.with_values((phrase_keys << 32) | parse_keys)

    def _trigger_positions(self, content: np.ndarray) -> np.ndarray:
        if len(content) < self.depth:
            return np.zeros(0, np.int64)
        hashes = np.zeros(len(content) - _NGRAM_BYTES + 1, np.uint32)
        for offset in range(_NGRAM_BYTES):
            hashes += content[offset : offset + len(hashes)]
            hashes *= _NGRAM_HASH_BASE
        ngrams_per_trigger = self.trigger_bytes - _NGRAM_BYTES + 1
        window_size = 1
        window_min = hashes
        while window_size < ngrams_per_trigger:
            step = min(window_size, ngrams_per_trigger - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == hashes[: len(window_min)])
            | (window_min == hashes[ngrams_per_trigger - 1 :])
        )

    def _dictionary_order(
        self, padded: np.ndarray, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, RaggedArray]:
        """Return each occurrence's phrase ID and the lexicographic ranks of each distinct phrase's suffixes."""
        phrases = padded * (
            np.arange(padded.shape[1]) < trigger_offsets[:, None] + self.trigger_bytes
        )
        unique_indices, phrase_ids = _rank_byte_strings(phrases[:, : self.depth])
        suffix_counts = trigger_offsets[unique_indices] + 1
        suffix_offsets = RaggedArray.from_lengths(
            expand_ranges(np.zeros_like(suffix_counts), suffix_counts), suffix_counts
        )
        suffixes = sliding_window_view(phrases, self.depth, axis=1)[
            unique_indices[suffix_offsets.owners], suffix_offsets.values
        ]
        return phrase_ids, suffix_offsets.with_values(_rank_byte_strings(suffixes)[1])

    def _parse_order(
        self, padded: np.ndarray, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix starting at each trigger, and a lookup table of rank intervals.

        Entry ``[rank, offset]`` is the ID of the interval whose suffixes share their first ``depth - offset`` bytes.
        """
        suffixes = sliding_window_view(padded, self.depth, axis=1)[
            np.arange(len(trigger_offsets)), trigger_offsets
        ]
        suffix_array, ranks = _rank_byte_strings(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        lcp_lengths = (sorted_suffixes != np.roll(sorted_suffixes, 1, axis=0)).argmax(
            axis=1
        )
        required_lengths = np.arange(self.depth, self.trigger_bytes - 1, -1)
        return ranks, np.cumsum(
            lcp_lengths[:, None] < required_lengths, axis=0, dtype=np.int32
        )


def _rank_byte_strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct byte row in lexicographic order, and the dense rank of every row."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    return np.unique(strings, return_index=True, return_inverse=True)[1:]
