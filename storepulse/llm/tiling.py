"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), and a seed index for finding candidate pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from storepulse.llm.arrays import (
    RaggedArray,
    RollingHash,
    expand_ranges,
    lengths_to_offsets,
    run_offsets,
)
from storepulse.llm.words import hash_shingles

_FILTER_BITS = 24


class Tile(NamedTuple):
    """A run of ``length`` tokens shared by an item and a text."""

    item_start: int
    text_start: int
    length: int


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two token sequences with common runs of at least ``min_match`` tokens, longest first.

    Tiles never overlap and may appear in any order in either sequence. Ties are broken by earliest position in the
    item, then in the text. The search length is halved whenever no match of that length remains.
    """
    item_seq = _TokenSequence(item)
    text_seq = _TokenSequence(text)
    tiles = []
    search_length = max(min_match, len(item))
    while True:
        matches = _find_maximal_matches(item_seq, text_seq, search_length)
        if not matches and search_length == min_match:
            return tiles
        if not matches:
            search_length = max(min_match, search_length // 2)
        # The remainder of a partially covered match may be longer than the next matches, which requires a rescan.
        longest_remainder = 0
        for match in sorted(matches, key=lambda tile: (-tile.length, tile)):
            if match.length <= longest_remainder:
                break
            item_free = item_seq.free[
                match.item_start : match.item_start + match.length
            ]
            text_free = text_seq.free[
                match.text_start : match.text_start + match.length
            ]
            num_free = np.count_nonzero(item_free & text_free)
            if num_free == match.length:
                item_free[:] = text_free[:] = False
                tiles.append(match)
            else:
                longest_remainder = max(longest_remainder, num_free)
        if np.count_nonzero(item_seq.free) < min_match:
            return tiles


class SeedIndex:
    """An inverted index from each ``min_match``-token shingle (seed) to its positions. Shorter items are skipped."""

    def __init__(self, items: RaggedArray, min_match: int):
        self.items, self.min_match = items, min_match
        seeds = hash_shingles(items, min_match)
        is_full_length = items.lengths[seeds.owners] >= min_match
        hashes = seeds.values[is_full_length]
        positions = expand_ranges(items.offsets[:-1], seeds.lengths)[is_full_length]
        order = np.argsort(hashes)
        self._places = RaggedArray(positions[order], run_offsets(hashes[order]))
        self._seeds = hashes[order][self._places.offsets[:-1]]
        slots = self._seeds >> (64 - _FILTER_BITS)
        self._filter = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
        np.bitwise_or.at(self._filter, slots >> 3, (1 << (slots & 7)).astype(np.uint8))

    def candidates(
        self, texts: RaggedArray, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``(text, item)`` index pairs whose shared seeds cover at least ``min_coverage`` of the item.

        Seed coverage is an upper bound on tile coverage.
        """
        seeds = hash_shingles(texts, self.min_match)
        slots = seeds.values >> (64 - _FILTER_BITS)
        seeds = seeds.where((self._filter[slots >> 3] >> (slots & 7)) & 1)
        seed_indices = np.searchsorted(self._seeds, seeds.values)
        shared = seeds.with_values(seed_indices).where(
            self._seeds.take(seed_indices, mode="clip") == seeds.values
        )
        for text in np.flatnonzero(shared.lengths):
            positions = self._places.take(np.unique(shared[text])).values
            covered = np.unique(positions[:, None] + np.arange(self.min_match))
            items, token_counts = np.unique(
                self.items.owners[covered], return_counts=True
            )
            yield from (
                (text, item)
                for item in items[
                    token_counts / self.items.lengths[items] >= min_coverage
                ]
            )


class _TokenSequence:
    """A token sequence with a ``free`` mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = lengths_to_offsets(self.free)
        starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
        return starts, self._hashes.between(starts, starts + length)


def _find_maximal_matches(
    item: _TokenSequence, text: _TokenSequence, min_length: int
) -> list[Tile]:
    """Return the maximal common runs of uncovered tokens that are at least ``min_length`` long."""
    (item_starts, item_hashes), (text_starts, text_hashes) = item.free_windows(
        min_length
    ), text.free_windows(min_length)
    order = np.argsort(text_hashes)
    lows, highs = (
        np.searchsorted(text_hashes[order], item_hashes, side)
        for side in ("left", "right")
    )
    matches = []
    for hit in np.flatnonzero(highs > lows):
        item_start = int(item_starts[hit])
        candidates = text_starts[order[lows[hit] : highs[hit]]]
        if item_start and item.free[item_start - 1]:
            prev = candidates - 1
            candidates = candidates[
                (prev < 0)
                | ~text.free[prev]
                | (text.tokens[prev] != item.tokens[item_start - 1])
            ]
        for text_start in candidates.tolist():
            max_length = min(
                len(item.tokens) - item_start, len(text.tokens) - text_start
            )
            item_slice = slice(item_start, item_start + max_length)
            text_slice = slice(text_start, text_start + max_length)
            is_match = (
                (item.tokens[item_slice] == text.tokens[text_slice])
                & item.free[item_slice]
                & text.free[text_slice]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= min_length:
                matches.append(Tile(item_start, text_start, length))
    return matches
