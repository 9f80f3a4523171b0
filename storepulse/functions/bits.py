"""Bit addressing for visitor bitmaps, which are stored sparsely as one row per non-zero 64-bit word."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default bitmap: 2^29 bits (64 MiB when full), addressed by a polynomial hash with this multiplier.
BITMAP_SIZE_LOG2 = 29
HASH_MULTIPLIER = 61

WORD_BITS_LOG2 = 6
WORD_BITS = 1 << WORD_BITS_LOG2


def bit_offset(
    value: Column, size_log2: int = BITMAP_SIZE_LOG2, multiplier: int = HASH_MULTIPLIER
) -> Column:
    """Hash ``value`` to a bit offset: ``h * multiplier + char`` folded over its string form, modulo the bitmap size."""
    if size_log2 < 1 or multiplier < 1 or size_log2 + multiplier.bit_length() > 62:
        raise ValueError(
            "bitmap size and hash multiplier must be positive and fit 62 bits together"
        )
    mask = (1 << size_log2) - 1
    return F.aggregate(
        F.split(value.cast("string"), ""),
        F.lit(0).cast("bigint"),
        lambda acc, char: (acc * multiplier + F.ascii(char)).bitwiseAND(mask),
    )


def word_index(offset: Column) -> Column:
    """Return the index of the word that contains the bit at ``offset``."""
    return F.shiftright(offset, WORD_BITS_LOG2)


def word_mask(offset: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``offset`` set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        offset.bitwiseAND(WORD_BITS - 1).cast("int"),
    )
