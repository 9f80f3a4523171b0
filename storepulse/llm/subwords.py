"""Subword tokenization with a public byte-pair encoding (BPE) vocabulary."""

import base64
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from storepulse.llm.arrays import RaggedArray

DEFAULT_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"

# BPE merges stay within a run of letters, digits or other symbols. Run length is capped because merging is quadratic.
_MAX_RUN_LENGTH = 64
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
_BOUNDED_PRETOKENIZE_PATTERN = _PRETOKENIZE_PATTERN.replace(
    "+", f"{{1,{_MAX_RUN_LENGTH}}}"
)


class SubwordVocabulary:
    """A vocabulary in tiktoken's rank format. It is serialized to the executors, so they do not need the file."""

    def __init__(self, path: str | None = None):
        """Load the ranks from ``path``, which defaults to :data:`DEFAULT_VOCAB_FILE` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
        ).read_bytes()

    def __len__(self) -> int:
        return len(_load_encoding(self._ranks, _PRETOKENIZE_PATTERN)[1])

    def spell(self, words: pa.Array) -> RaggedArray:
        """Encode each word as token ids. The first token of each word includes a leading space.

        Words must be non-empty and must not contain spaces.
        """
        # Bounded quantifiers make the regex much slower, so only use them for words long enough to reach the cap.
        is_long = pc.greater(pc.binary_length(words), _MAX_RUN_LENGTH)
        encoded = pa.repeat(b"", len(words))
        for pattern, mask in (
            (_PRETOKENIZE_PATTERN, pc.invert(is_long)),
            (_BOUNDED_PRETOKENIZE_PATTERN, is_long),
        ):
            if mask.true_count:
                encoded = pc.replace_with_mask(
                    encoded, mask, self._merge(words.filter(mask), pattern)
                )
        return RaggedArray.from_binary(encoded, np.int32)

    def _merge(self, words: pa.Array, pattern: str) -> pa.Array:
        encoding, is_word_start = _load_encoding(self._ranks, pattern)
        text = (
            RaggedArray.from_binary(pc.binary_join_element_wise("", words, " "))
            .values.tobytes()
            .decode()
        )
        ids = encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        return RaggedArray(
            ids, np.append(np.flatnonzero(is_word_start.take(ids)), len(ids))
        ).to_binary()


@cache
def _load_encoding(
    content: bytes, pattern: str
) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    is_word_start = np.zeros(max(ranks.values()) + 1, bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    # With no special tokens, tiktoken matches an empty one at every character. Two consecutive spaces are a safe
    # placeholder because they never occur in the joined words.
    placeholder_tokens = {"  ": len(is_word_start)}
    return (
        tiktoken.Encoding(
            "subwords",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=placeholder_tokens,
        ),
        is_word_start,
    )
