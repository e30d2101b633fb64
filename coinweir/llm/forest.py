"""An LSH forest over one shard of vectors (Bawa, Condie and Ganesan, "LSH Forest", 2005)."""

from collections.abc import Iterator

import numpy as np

HASH_BITS = 48

_ROW_BATCH_SIZE = 512


class LSHForest:
    """Random-hyperplane hashes of the vectors, sorted per tree so that each prefix is a contiguous range.

    Each key is a tree number followed by a hash, so all trees share one sorted array. Vectors are augmented
    with an extra coordinate that equalizes their norms, so a larger inner product means a smaller angle
    (Neyshabur and Srebro, 2015).
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._size, self._trees = len(vectors), trees
        rng = np.random.default_rng(seed)
        self._planes = rng.standard_normal(
            (vectors.shape[1] + 1, trees * HASH_BITS), np.float32
        )
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        keys = self._keys_of(scaled, np.sqrt(squared_norms.max() - squared_norms)).T
        order = np.argsort(keys, axis=1)
        # Sentinel keys at both ends ensure that every range has a neighbour on each side.
        self._keys = np.concatenate(
            [
                [0],
                np.take_along_axis(keys, order, axis=1).ravel(),
                [(trees + 1) << HASH_BITS],
            ]
        )
        self._rows = np.concatenate([[0], order.ravel(), [0]], dtype=np.int32)

    def _keys_of(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, extra_coordinate]).astype(np.float32)
        packed = np.zeros((len(vectors), self._trees, 8), np.uint8)
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            signs = np.packbits(
                augmented[start : start + _ROW_BATCH_SIZE] @ self._planes > 0, axis=1
            )
            packed[start : start + _ROW_BATCH_SIZE, :, : HASH_BITS // 8] = (
                signs.reshape(len(signs), self._trees, -1)
            )
        return packed.view("<i8")[:, :, 0] | (
            np.arange(1, self._trees + 1) << HASH_BITS
        )

    def _query_keys(self, queries: np.ndarray) -> np.ndarray:
        return self._keys_of(
            queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))
        )

    def _match_outside(
        self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each key's longest prefix match outside its range, in bits; negative if its tree is exhausted."""
        return (
            HASH_BITS
            - np.frexp(
                np.minimum(keys ^ self._keys[starts - 1], keys ^ self._keys[ends])
            )[1]
        )

    def _ranges(
        self, keys: np.ndarray, budget: float, floors: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate ranges by starting at a query's longest prefix match and ascending all trees in step.

        A query stops once its ranges hold ``budget`` entries or it reaches its minimum prefix length in ``floors``.
        """
        starts = np.searchsorted(self._keys, keys)
        ends = starts.copy()
        match_lengths = self._match_outside(keys, starts, ends)
        for level in range(match_lengths.max(), -1, -1):
            is_active = ((ends - starts).sum(axis=1) < budget) & (level >= floors)
            to_expand = np.nonzero((match_lengths == level) & is_active[:, None])
            width = 1 << (HASH_BITS - level)
            prefixes = keys[to_expand] & -width
            starts[to_expand], ends[to_expand] = np.searchsorted(
                self._keys, [prefixes, prefixes + width]
            )
            match_lengths[to_expand] = self._match_outside(
                keys[to_expand], starts[to_expand], ends[to_expand]
            )
        return starts, ends

    def candidates(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield, per query, the sorted row indices of at least ``budget`` entries with the longest prefix matches."""
        for starts, ends in zip(*self._ranges(self._query_keys(queries), budget)):
            cumulative_sizes = np.cumsum(ends - starts)
            is_candidate = np.zeros(self._size, bool)
            is_candidate[
                self._rows[
                    np.arange(cumulative_sizes[-1])
                    + np.repeat(ends - cumulative_sizes, ends - starts)
                ]
            ] = True
            yield np.flatnonzero(is_candidate)

    def budgets_to_reach(
        self, queries: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return, for each (query, row) pair, the minimum budget at which the row becomes a candidate."""
        keys_by_row = np.empty((self._size, self._trees), np.int64)
        keys_by_row[self._rows[1:-1], np.repeat(np.arange(self._trees), self._size)] = (
            self._keys[1:-1]
        )
        query_keys = self._query_keys(queries)
        max_match_lengths = (
            HASH_BITS - np.frexp((query_keys ^ keys_by_row[row_indices]).min(axis=1))[1]
        )
        starts, ends = self._ranges(query_keys, np.inf, floors=max_match_lengths + 1)
        return (ends - starts).sum(axis=1) + 1
