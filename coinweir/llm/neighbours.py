"""Approximate maximum inner product search with an LSH forest.

The top levels of the forest are distributed across the cluster: vectors and queries are partitioned into *cells*
by a short hash prefix. Each *shard* of a cell has its own sorted arrays for the lower levels. Both the prefix
length and the search budget per shard are tuned against brute-force results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinweir.llm.forest import LSHForest
from coinweir.llm.tasks import (
    as_lists,
    map_arrays,
    prepare_workers,
    choose_num_partitions,
)
from coinweir.operators.joins import lookup_join
from coinweir.workspace import stage

TREES = 64
TARGET_RECALL = 0.97
TUNING_QUERIES = 200
SHARD_BYTES = 32 * 1024**2

_BYTES_PER_ENTRY = 12
_MAX_TOP_TREES = 32
_CELL_KEYS = ["dimensions", "prefix"]
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, vec_id bigint, score double, cosine double, budget bigint"
)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return typed_vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).distinct()


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Top(NamedTuple):
    """The forest's top-level partitioning: each tree assigns a vector to a cell by its first ``bits`` hash bits."""

    trees: int = 1
    bits: int = 0

    @classmethod
    def cheapest(cls, cosines: np.ndarray, shards: int, recall: float) -> "Top":
        """Choose the partitioning with the fewest shards per query that meets ``recall`` for these ``cosines``."""
        collision_probs = 1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi
        options = (
            cls(*params)
            for params in product(
                range(1, _MAX_TOP_TREES + 1), range(1, shards.bit_length())
            )
        )
        feasible = [
            option
            for option in options
            if 1 - np.mean((1 - collision_probs**option.bits) ** option.trees) >= recall
        ]
        return min([cls(), *feasible], key=lambda option: option.trees / 2**option.bits)

    def _prefixes(self, embeddings: pa.ListArray) -> pa.ListArray:
        dimensions = embeddings.value_lengths().to_numpy()
        prefixes = np.tile(np.arange(self.trees) << self.bits, (len(embeddings), 1))
        for dim in np.unique(dimensions):
            planes = np.random.default_rng(dim).standard_normal(
                (dim, self.trees * self.bits)
            )
            signs = (
                _l2_normalize(_to_matrix(embeddings.filter(dimensions == dim))) @ planes
                > 0
            )
            prefixes[dimensions == dim] += signs.reshape(-1, self.trees, self.bits) @ (
                1 << np.arange(self.bits)
            )
        return as_lists(prefixes.ravel(), np.arange(len(embeddings) + 1) * self.trees)

    def place(self, df: DataFrame) -> DataFrame:
        """Assign vectors to cells, returning one row per (vector, cell) pair."""
        prefixes = (
            map_arrays(self._prefixes, "array<bigint>", "embedding")
            if self.bits
            else F.lit([0])
        )
        return df.withColumns(
            {"dimensions": F.array_size("embedding"), "prefix": F.explode(prefixes)}
        )


def _find_top_k(
    vectors: np.ndarray, row_indices: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
    scores = np.einsum("ij,j->i", vectors.take(row_indices, axis=0), query)
    if len(row_indices) > k:
        meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
        row_indices = row_indices[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.argsort(-scores, kind="stable")[:k]
    return row_indices[order], scores[order]


def _make_shard_search(
    k: int, trees: int, budget: int | None
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Build a function that searches one shard with an LSH forest.

    If ``budget`` is None, it searches by brute force and records the budget needed to find each neighbour.
    """

    def to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        return table["vec_id"].to_numpy(), _to_matrix(
            table["embedding"].combine_chunks()
        )

    def search(key: tuple, shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            ids, empty_floats = np.empty(0, np.int64), np.empty(0)
            return pa.table(
                {
                    "query_id": ids,
                    "vec_id": ids,
                    "score": empty_floats,
                    "cosine": empty_floats,
                    "budget": ids,
                }
            )
        (ids, vectors), (query_ids, queries) = to_sorted_arrays(
            shard
        ), to_sorted_arrays(query_block)
        forest = LSHForest(vectors, trees, seed=key[0].as_py())
        candidates = (
            forest.candidates(queries, budget)
            if budget
            else [np.arange(len(ids))] * len(queries)
        )
        results = [
            _find_top_k(vectors, row_indices[ids[row_indices] != query_id], query, k)
            for query_id, query, row_indices in zip(query_ids, queries, candidates)
        ]
        query_indices = np.repeat(
            np.arange(len(queries)), [len(row_indices) for row_indices, _ in results]
        )
        row_indices, scores = map(np.concatenate, zip(*results))
        tuning_metrics = {
            "cosine": pa.nulls(len(row_indices), pa.float64()),
            "budget": pa.nulls(len(row_indices), pa.int64()),
        }
        if budget is None and len(row_indices):
            cosines = (
                _l2_normalize(queries[query_indices])
                * _l2_normalize(vectors[row_indices])
            ).sum(axis=1)
            tuning_metrics = {
                "cosine": cosines,
                "budget": forest.budgets_to_reach(queries[query_indices], row_indices),
            }
        return pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": ids[row_indices],
                "score": scores,
                **tuning_metrics,
            }
        )

    return search


def _assign_partition(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), num_partitions_col)


def _replicate_to_partitions(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_partitions_col) - 1))


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialized ``vectors`` split into ``shards``, each sized to fit in one task with its forest.

    A skewed cell, such as one with many copies of a vector, is hash-partitioned into several shards, and its
    queries are replicated to each in blocks. The closer the true neighbours are, the fewer shards a query
    searches. If the vectors have no structure, it may have to search all of them.
    """

    vectors: DataFrame
    shards: int
    rows_per_shard: int
    trees: int

    @classmethod
    def build(
        cls, vectors: DataFrame, trees: int = TREES, shard_bytes: int = SHARD_BYTES
    ) -> "VectorIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

        Rows are excluded, both as entries and as queries, if the id is null or the vector is null, empty, all
        zeros or has a null or non-finite component. Identical rows are deduplicated, and an id with several
        vectors is scored by its best match. Only vectors of the same dimension are compared.
        """
        valid_vectors = stage(_get_valid_vectors(vectors), "vectors")
        num_vectors, max_dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.array_size("embedding"))
        ).first()
        rows_per_shard = max(
            2, shard_bytes // (8 * (max_dimensions or 0) + _BYTES_PER_ENTRY * trees)
        )
        return cls(
            valid_vectors,
            max(1, math.ceil(num_vectors / rows_per_shard)),
            rows_per_shard,
            trees,
        )

    def _cells(self, queries: DataFrame, partitioning: Top) -> DataFrame:
        """Return the ``shards`` and ``blocks`` counts for each cell that has both indexed vectors and queries."""
        shard_counts = (
            partitioning.place(self.vectors)
            .groupBy(_CELL_KEYS)
            .agg(F.ceil(F.count("*") / self.rows_per_shard).alias("shards"))
        )
        query_counts = (
            partitioning.place(queries)
            .groupBy(_CELL_KEYS)
            .agg(F.count("*").alias("queries"))
        )
        return shard_counts.join(query_counts, _CELL_KEYS).withColumn(
            "blocks", F.ceil(2 * F.col("queries") / self.rows_per_shard)
        )

    def _search(
        self, queries: DataFrame, partitioning: Top, k: int, budget: int | None
    ) -> DataFrame:
        cells = stage(self._cells(queries, partitioning), "cells")
        group_keys = ["shard", "block", *_CELL_KEYS]
        num_partitions = choose_num_partitions(
            queries, cells.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 0
        )

        def partition_for_cogroup(
            df: DataFrame, shard: Column, block: Column
        ) -> DataFrame:
            assigned = lookup_join(
                partitioning.place(df), cells, _CELL_KEYS
            ).withColumns({"shard": shard, "block": block})
            # Alias the columns to avoid ambiguous references when both sides read the same table.
            aliased_columns = (
                F.col(name).alias(name) for name in (*group_keys, "vec_id", "embedding")
            )
            return assigned.select(*aliased_columns).repartition(
                num_partitions, *group_keys
            )

        prepare_workers()
        grouped_vectors = partition_for_cogroup(
            self.vectors,
            _assign_partition("shards"),
            _replicate_to_partitions("blocks"),
        ).groupBy(group_keys)
        grouped_queries = partition_for_cogroup(
            queries, _replicate_to_partitions("shards"), _assign_partition("blocks")
        ).groupBy(group_keys)
        matches = grouped_vectors.cogroup(grouped_queries).applyInArrow(
            _make_shard_search(k, self.trees, budget), _SEARCH_RESULT_SCHEMA
        )
        unique_matches = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score"),
            F.max("cosine").alias("cosine"),
            F.min("budget").alias("budget"),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return unique_matches.withColumn("rank", rank).filter(F.col("rank") <= k)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        tuning_queries: int = TUNING_QUERIES,
    ) -> tuple[Top, int]:
        """Choose the :class:`Top` partitioning and search budget (forest entries per shard) that meet ``recall``.

        Ground truth comes from a brute-force search of all rows for at most ``tuning_queries`` queries. If
        the partitioning lets queries skip shards, it is allotted half of the allowed recall loss.
        """
        sample = stage(
            _get_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id", "embedding"))
            .limit(tuning_queries),
            "queries",
        )
        ground_truth = self._search(sample, Top(), k, budget=None).toArrow()
        partitioning = Top()
        if len(ground_truth):
            partitioning = Top.cheapest(
                ground_truth["cosine"].to_numpy(), self.shards, math.sqrt(recall)
            )
        shard_searches_saved = F.sum(
            F.col("queries") * (self.shards / partitioning.trees - F.col("shards"))
        )
        if (
            partitioning.bits
            and (
                self._cells(sample, partitioning).agg(shard_searches_saved).first()[0]
                or 0
            )
            > 0
        ):
            ground_truth = self._search(sample, partitioning, k, budget=None).toArrow()
            recall = math.sqrt(recall)
        else:
            partitioning = Top()
        measured_budget = (
            int(np.quantile(ground_truth["budget"].to_numpy(), recall, method="higher"))
            if len(ground_truth)
            else 0
        )
        # Each row has one entry per tree, so trees * (k + 1) entries cover at least k rows besides the query itself.
        return partitioning, max(measured_budget, self.trees * (k + 1))

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        tuning_queries: int = TUNING_QUERIES,
    ) -> DataFrame:
        """Find each query's approximate top ``k`` neighbours by inner product, or all candidates if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by the
        smaller id, and a query never matches its own id. The result is empty if the index or ``queries`` is empty.
        """
        valid_queries = stage(_get_valid_vectors(queries), "queries")
        partitioning, budget = self.tune(valid_queries, k, recall, tuning_queries)
        neighbours = self._search(valid_queries, partitioning, k, budget)
        if partitioning.bits:
            # Fall back to searching all shards for queries whose cells returned fewer than k neighbours.
            neighbours = stage(neighbours, "neighbours")
            complete_query_ids = neighbours.filter(F.col("rank") == k).select(
                "query_id"
            )
            incomplete_queries = valid_queries.join(
                complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            neighbours = neighbours.join(
                complete_query_ids, "query_id", "left_semi"
            ).unionByName(self._search(incomplete_queries, Top(), k, budget))
        return neighbours.select("query_id", "rank", "vec_id", "score")
