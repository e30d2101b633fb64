"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints (Charikar, 2002)."""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coinweir.llm.columns import pack_row_struct
from coinweir.llm.survivors import deduplicate_by_group
from coinweir.llm.tasks import map_batches, map_texts
from coinweir.operators.graph import connected_components
from coinweir.operators.joins import skew_join
from coinweir.workspace import stage

SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 8192
CELL_SIZE = 65536

_BITS = 64
_SEED = 42
# The largest batch that cannot overflow a uint16 counter.
_SHINGLE_BATCH_SIZE = 65535
_COMPARISON_BATCH_SIZE = 65536


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash: the strict bitwise majority of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Null text or text with no words has a fingerprint of zero.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(text_bytes, shingle_words)
                    for text_bytes in encoded
                ),
                np.int64,
            )
        )

    return map_texts(fingerprint_texts, "bigint", text)


def _cells(count: int, radius: int, cell_size: int) -> Column:
    """Return a fingerprint's cells (LSH buckets). Any two within Hamming distance ``radius`` share at least one.

    Two such fingerprints must match on one of ``radius + 1`` disjoint bands of bits. Band width grows with
    the corpus to keep the number of comparisons per fingerprint roughly constant.
    """
    band_width = min(
        math.ceil(math.log2(max(count / cell_size, 1))), _BITS // (radius + 1), 32
    )
    if 2**band_width <= radius + 1:
        return F.array(F.lit(0))
    band_values = [
        F.shiftrightunsigned("fingerprint", band * band_width).bitwiseAND(
            2**band_width - 1
        )
        for band in range(radius + 1)
    ]
    return F.array(
        *(value + (band << band_width) for band, value in enumerate(band_values))
    )


def find_candidate_tile_pairs(
    distinct_fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the tile pairs (``ours``, ``theirs``) that may contain fingerprints within ``radius`` of each other.

    A tile holds up to about ``tile_size`` fingerprints with the same cell and popcount, even in skewed
    cells. Tiles whose popcounts differ by more than ``radius`` are never paired.
    """
    bucketed = distinct_fingerprints.select(
        "fingerprint",
        F.explode(_cells(distinct_fingerprints.count(), radius, cell_size)).alias(
            "cell"
        ),
        F.bit_count("fingerprint").alias("population"),
    )
    join_keys = ["cell", "population"]
    tile_counts = bucketed.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = skew_join(bucketed, tile_counts, join_keys).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    tiles = stage(
        tiled.groupBy(*join_keys, "tile").agg(
            F.collect_list("fingerprint").alias("ours")
        ),
        "tiles",
    )
    right_tiles = tiles.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(radius)))
    ).selectExpr(
        "cell",
        "population - gap AS population",
        "gap",
        "tile AS their_tile",
        "ours AS theirs",
    )
    return skew_join(
        tiles,
        right_tiles.hint("merge"),
        join_keys,
        also=F.expr("gap > 0 OR tile <= their_tile"),
    )


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left`` and ``right`` pair in place, pointing every node at the minimum index in its component."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def compare_tiles(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles exactly. Return at most one edge per entry, preserving the connectivity of matching pairs."""
    fingerprints = np.concatenate([left_tile, right_tile])
    parents = np.arange(len(fingerprints))
    step = max(1, _COMPARISON_BATCH_SIZE // len(right_tile))
    for start in range(0, len(left_tile), step):
        distances = np.bitwise_count(
            (left_tile[start : start + step, None] ^ right_tile).view(np.uint64)
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero((distances <= radius) & (distances > 0)), len(right_tile)
            )
            _union_components(parents, start + rows, len(left_tile) + columns)
    has_edge = fingerprints != fingerprints[parents]
    return fingerprints[has_edge], fingerprints[parents[has_edge]]


def _build_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int, cell_size: int
) -> DataFrame:
    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["ours"], batch["theirs"]):
                edges = compare_tiles(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                yield pa.record_batch(list(edges), ["a", "b"])

    # Tile pairs are small but CPU-intensive, so set the partition count to stop AQE coalescing by size.
    num_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = find_candidate_tile_pairs(
        distinct_fingerprints, radius, tile_size, cell_size
    )
    repartitioned = pairs.repartition(
        num_partitions, "cell", "population", "tile", "gap", "their_tile"
    )
    return map_batches(
        repartitioned.select("ours", "theirs"), compare_tile_pairs, "a bigint, b bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int, cell_size: int
) -> DataFrame:
    """Return each ``row`` with its ``fingerprint`` and its connected component's minimum fingerprint and id."""
    row_struct = pack_row_struct(docs, "text", "fingerprint", "component_id")
    fingerprinted = stage(
        docs.select(
            row_struct, fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_fingerprints = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("row.doc_id").alias("least_id")),
        "fingerprints",
    )
    components = connected_components(
        _build_edges(distinct_fingerprints, radius, tile_size, cell_size)
    ).withColumnRenamed("id", "fingerprint")
    assignments = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = assignments.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_join(
        fingerprinted,
        skew_join(assignments.drop("least_id"), component_ids, ["component"]),
        ["fingerprint"],
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Replace each row's ``text`` with its :func:`fingerprint` and a ``component_id``.

    Fingerprints match if their Hamming distance is at most ``radius``. ``component_id`` is the minimum ``doc_id``
    in the connected component. No match is missed; ``tile_size`` and ``cell_size`` only affect the execution plan.
    Fingerprints are deduplicated first, so many identical documents cost no more to compare than one.

    Null and empty texts are matched like any other, as are rows with a null id. A component whose ids are
    all null has a null ``component_id``. Duplicate rows are preserved.
    """
    return _assign_components(docs, shingle_words, radius, tile_size, cell_size).select(
        "row.*", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one unchanged row per group from :func:`find_near_duplicate_groups`, choosing the minimum ``doc_id``."""

    def assign_groups(keyed_docs: DataFrame) -> DataFrame:
        groups = _assign_components(
            keyed_docs, shingle_words, radius, TILE_SIZE, CELL_SIZE
        )
        return groups.select("row.*", "component", "component_id")

    # Group by component, as two groups can share a component_id when doc ids are duplicated or null.
    return deduplicate_by_group(
        docs,
        assign_groups,
        "component",
        F.col("doc_id").eqNullSafe(F.col("component_id")),
    )
