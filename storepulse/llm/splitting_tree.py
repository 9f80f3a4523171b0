"""Assign exact quotas of blocks to shards as a global shuffle would, without communication between shards."""

import numpy as np

from storepulse.llm.arrays import expand_ranges, splitmix64_mix

# NumPy's hypergeometric sampler requires a population below one billion.
MAX_BLOCKS = 900_000_000

_FEISTEL_ROUNDS = 4


def sample_shard(
    quotas: np.ndarray, shard_id: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(source, block)`` pairs of one shard, in shuffled order.

    Across all shards, each source's blocks in ``[0, quota)`` are sampled exactly once, and shard sizes differ by at
    most one block.
    """
    starts, counts = _descend(quotas, shard_id, shards, seed)
    sources = np.repeat(np.arange(len(quotas)), counts)
    blocks = permute(
        expand_ranges(starts, counts),
        quotas[sources],
        splitmix64_mix(splitmix64_mix(sources) + seed),
    )
    order = np.random.default_rng([seed, shard_id, shard_id + 1]).permutation(
        len(sources)
    )
    return sources[order], blocks[order]


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position into ``[0, size)`` using a pseudorandom permutation determined by its size and key.

    A Feistel network permutes the range up to the next power of four, and is reapplied to any out-of-range result
    (cycle walking).
    """
    result = positions.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(result))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64_mix(keys[pending] + (right << 8) + round_index) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _descend(
    quotas: np.ndarray, shard_id: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend the splitting tree to a shard's leaf and return each source's start offset and sample count.

    Each node splits its counts between its two children using the multivariate hypergeometric distribution. The split
    is seeded by the node's shard range, so all leaves compute the same split at their common ancestors.
    """
    total, low, high = int(quotas.sum()), 0, shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard_id < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts
