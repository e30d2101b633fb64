"""The log-frequency Bloom filter of Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

A count c is quantised to the level ``1 + floor(log2(c))`` and stored by inserting the pairs (key, 1) up
to (key, level). A lookup probes increasing levels until a pair is absent. Levels are therefore never
underestimated, and each level of overestimation requires another false positive.

The upper 32 bits of a 64-bit key select its shard. Within the shard, the key is identified by its lower 32 bits,
the *tag*, so only the tag needs to be shuffled. In a shard of a million keys, about one in 4,000 has a tag
collision, which can only cause an overestimate.
"""

from dataclasses import dataclass

import numpy as np

from coinweir.llm.words import mix64

_NUM_HASHES = 4
_MAX_LEVEL = 63


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the log-frequency level of each count, or 0 for a zero count."""
    return np.frexp(counts)[1].astype(np.uint8)


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.concatenate([[0], (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2])[levels]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition unsigned 64-bit keys into equal-width shards."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def get_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits, which identify each key within its shard. This operation is idempotent."""
    return keys.astype(np.uint32)


def _get_bit_positions(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask for each (key, level) pair.

    All bits of a pair are in one 64-bit block, so a probe costs one memory access.
    """
    hashes = mix64(get_key_tags(keys) | np.uint64(level << 32))
    masks = np.zeros_like(hashes)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << ((hashes >> 6 * hash_index) & 63)
    return ((hashes >> 32) * shard_sizes >> 32).view(np.int64), masks


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's blocks from distinct keys, sized to keep the false positive rate constant."""
    levels = quantise(counts)
    blocks = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            blocks, *_get_bit_positions(keys, level, np.uint64(len(blocks)))
        )
    return blocks


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded Bloom filter, stored as concatenated ``blocks`` with the shard offsets in ``bounds``."""

    blocks: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level using repeated membership probes."""
        shard_ids = get_shard_ids(keys, len(self.bounds) - 1)
        shard_offsets = self.bounds[shard_ids]
        shard_sizes = np.diff(self.bounds).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(shard_sizes)
        for level in range(1, _MAX_LEVEL + 1):
            block_indices, masks = _get_bit_positions(
                keys[active], level, shard_sizes[active]
            )
            active = active[
                self.blocks[shard_offsets[active] + block_indices] & masks == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels
