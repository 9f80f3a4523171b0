"""A trigram inverted index, and a compiler from regular expressions to Boolean trigram queries for prefiltering.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are ASCII and case-insensitive.
"""

import math
import re
import string
from itertools import product
from re import _constants as syntax
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa

from storepulse.llm.arrays import RaggedArray, run_offsets
from storepulse.llm.words import to_lowercase_bytes

# An OR of alternatives, each an AND of clauses, each an OR of trigrams. An empty alternative matches any text.
TrigramQuery = list[list[np.ndarray]]

# One alternative of a regex: the set of bytes allowed at each position, or ``None`` for an unconstrained gap.
_ByteSetSequence = list[frozenset[int] | None]

_MATCH_ANY: list[_ByteSetSequence] = [[None]]
_MAX_ALTERNATIVES = 64
_MAX_CLAUSE_TRIGRAMS = 4096
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that matches ``pattern`` under ``re.ASCII``.

    Parts of the pattern with too many possibilities to enumerate add no constraint.
    """
    alternatives = []
    for sequence in _expand_nodes(regex_parser.parse(pattern, re.ASCII)):
        windows = dict.fromkeys(
            window
            for window in zip(sequence, sequence[1:], sequence[2:])
            if None not in window
        )
        selective_windows = (
            window
            for window in windows
            if math.prod(map(len, window)) <= _MAX_CLAUSE_TRIGRAMS
        )
        alternatives.append(
            [
                _pack_trigram(*np.array(sorted(product(*window)), np.uint32).T)
                for window in selective_windows
            ]
        )
    return alternatives


class TrigramIndex:
    """An inverted index over a batch of texts, mapping each trigram to the texts that contain it."""

    def __init__(self, texts: pa.Array):
        content = to_lowercase_bytes(texts)
        self._size = len(content)
        row_bits = len(content).bit_length()
        key_type = np.min_scalar_type(0xFFFFFF << row_bits)
        values = content.values.astype(key_type)
        rows = content.owners.astype(key_type)
        keys = (
            _pack_trigram(values[:-2], values[1:-1], values[2:]) << row_bits
        ) | rows[2:]
        keys = np.sort(keys[rows[:-2] == rows[2:]])
        keys = keys[run_offsets(keys)[:-1]]
        self._postings = RaggedArray(
            keys & ((1 << row_bits) - 1), run_offsets(keys >> row_bits)
        )
        self._trigrams = keys[self._postings.offsets[:-1]] >> row_bits

    def search(self, query: TrigramQuery) -> np.ndarray:
        """Return the indices of the texts that satisfy the query."""
        is_match = np.zeros(self._size, bool)
        for clauses in query:
            is_candidate = ~is_match
            for clause in clauses:
                if not is_candidate.any():
                    break
                is_candidate &= self._having_any(clause)
            is_match |= is_candidate
        return np.flatnonzero(is_match)

    def _having_any(self, trigrams: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._trigrams, trigrams, side)
            for side in ("left", "right")
        )
        has_trigram = np.zeros(self._size, bool)
        has_trigram[self._postings.take(starts[ends > starts]).values] = True
        return has_trigram


def _pack_trigram(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return (first << 16) | (second << 8) | third


def _expand_nodes(nodes: regex_parser.SubPattern) -> list[_ByteSetSequence]:
    sequences = [[]]
    for opcode, argument in nodes:
        sequences = _concat_alternatives(sequences, _expand_node(opcode, argument))
    return sequences


def _concat_alternatives(
    prefixes: list[_ByteSetSequence], suffixes: list[_ByteSetSequence]
) -> list[_ByteSetSequence]:
    suffixes = (
        suffixes if len(prefixes) * len(suffixes) <= _MAX_ALTERNATIVES else _MATCH_ANY
    )
    return [prefix + suffix for prefix in prefixes for suffix in suffixes]


def _expand_node(opcode: int, argument: object) -> list[_ByteSetSequence]:
    if opcode is syntax.LITERAL:
        return [[_expand_character_class([(opcode, argument)])]]
    if opcode is syntax.IN:
        return [[_expand_character_class(argument)]]
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, body = argument
        return _MATCH_ANY if added_flags & re.UNICODE else _expand_nodes(body)
    if opcode is syntax.BRANCH:
        return [
            sequence for branch in argument[1] for sequence in _expand_nodes(branch)
        ]
    if opcode in _REPEAT_OPCODES:
        return _expand_repeat(*argument)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return [[]]
    return _MATCH_ANY


def _expand_repeat(
    min_count: int, max_count: int, body: regex_parser.SubPattern
) -> list[_ByteSetSequence]:
    """Unroll a repetition up to three times, which is enough to produce every trigram it is guaranteed to contain."""
    body_sequences = _expand_nodes(body)
    if (min_count, max_count) == (0, 1):
        return [[], *body_sequences]
    sequences, unroll_count = [[]], min(min_count, 3)
    for _ in range(unroll_count):
        sequences = _concat_alternatives(sequences, body_sequences)
    return (
        sequences
        if max_count == unroll_count
        else _concat_alternatives(sequences, _MATCH_ANY)
    )


def _expand_character_class(members: list[tuple[int, object]]) -> frozenset[int] | None:
    """Return the lowercased bytes of a character class, or ``None`` if it is negated, non-ASCII or unsupported."""
    allowed = bytearray()
    for opcode, argument in members:
        if opcode is syntax.LITERAL and argument < 0x80:
            allowed.append(argument)
        elif opcode is syntax.RANGE and argument[1] < 0x80:
            allowed.extend(range(argument[0], argument[1] + 1))
        elif opcode is syntax.CATEGORY and argument is syntax.CATEGORY_DIGIT:
            allowed.extend(string.digits.encode())
        else:
            return None
    return frozenset(allowed.lower())
