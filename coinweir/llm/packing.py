"""Pack documents into training sequences without unnecessary truncation.

Implements the method from Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.llm.columns import pack_row_struct, columns_except
from coinweir.llm.tasks import as_lists, flatten_lists, map_arrays, prepare_workers
from coinweir.llm.words import bounds_after_removal, get_text_indices
from coinweir.workspace import stage

PIECES_PER_SHARD = 200_000
PIECE_FIELDS = "piece: int, start: bigint, length: bigint"


class _OpenSequences:
    """A segment tree of partially filled sequences, indexed by remaining capacity.

    Leaf ``i`` stores ``i`` if any sequence has exactly that much capacity left, and zero otherwise. Each
    internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity + 1)]

    def _mark(self, remaining: int, value: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2

    def add(self, sequence_id: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_id)
        self._mark(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity, or None if none fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._mark(remaining, 0)
        return sequence_id, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's sequence id (the index of the sequence's first item) and offset. Ties keep input order."""
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_sequences = _OpenSequences(capacity)
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, remaining = open_sequences.take_tightest(length) or (
            index,
            capacity,
        )
        sequence_ids[index], offsets[index] = sequence_id, capacity - remaining
        if remaining > length:
            open_sequences.add(sequence_id, remaining - length)
    return sequence_ids, offsets


def split_into_pieces(ids: Column | str, capacity: int, end_id: int) -> Column:
    """Append ``end_id`` to a list of token ids, and split the result only if it exceeds ``capacity``.

    Each piece has a zero-based index ``piece``, its ``start`` in the list, its ``length`` and its ``ids``. A
    null or empty list produces one piece containing only ``end_id``. Null ids are skipped.
    """

    def split_lists(lists: pa.ListArray) -> pa.ListArray:
        tokens, bounds = flatten_lists(lists)
        bounds = bounds_after_removal(
            tokens.is_null().to_numpy(zero_copy_only=False), bounds
        )
        terminated_ids = np.insert(tokens.drop_null().to_numpy(), bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        piece_bounds = np.concatenate([[0], np.cumsum(-(-sizes // capacity))])
        doc_indices = get_text_indices(piece_bounds)
        piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
        lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
        piece_tokens = as_lists(
            terminated_ids, np.concatenate([[0], np.cumsum(lengths)])
        )
        pieces = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": piece_tokens,
        }
        return as_lists(pa.record_batch(pieces).to_struct_array(), piece_bounds)

    return map_arrays(
        split_lists, f"array<struct<{PIECE_FIELDS}, ids: array<int>>>", ids
    )


def explode_pieces(tokenized: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Apply :func:`split_into_pieces` to ``ids`` and return one row per piece, keeping the other columns."""
    other_columns = columns_except(tokenized, "ids", "piece", "start", "length")
    return tokenized.select(
        *other_columns, F.inline(split_into_pieces("ids", capacity, end_id))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` using best-fit decreasing bin packing.

    ``length`` must be between 1 and ``capacity``. Every row is assigned, including duplicates and rows with
    nulls in other columns. Only row ids and lengths are sent to the packing tasks. They are hash-partitioned
    into shards of about ``pieces_per_shard``, regardless of source or size, so each shard has the same
    length distribution as the corpus and packs almost as efficiently as a single global pass.
    """
    indexed_pieces = pieces.select(
        pack_row_struct(pieces, "sequence_id", "offset"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Materialize so the generated row ids are stable across task retries.
    indexed_pieces = stage(indexed_pieces, "pieces")
    num_shards = max(1, math.ceil(indexed_pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        row_ids = shard["number"].to_numpy()
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
        sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
        return pa.table(
            {"number": row_ids, "sequence_id": row_ids[sequence_ids], "offset": offsets}
        )

    prepare_workers()
    assignments = (
        indexed_pieces.select(
            "number",
            "row.length",
            F.pmod(F.xxhash64("number"), F.lit(num_shards)).alias("shard"),
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed_pieces.join(assignments.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``sequence_id``, token ``ids`` and piece start ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )
