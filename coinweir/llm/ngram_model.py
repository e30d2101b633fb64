"""An n-gram language model with counts stored in a log-frequency Bloom filter."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from coinweir.folders import escape_glob
from coinweir.llm.bloom import (
    LogFrequencyFilter,
    build_shard,
    dequantise,
    get_shard_ids,
    get_key_tags,
)
from coinweir.llm.columns import pack_row_struct, columns_except
from coinweir.llm.saving import load_arrays, save_arrays
from coinweir.llm.tasks import (
    SLICE_BYTES,
    as_binaries,
    as_lists,
    map_batches,
    map_texts,
    sanitize_text,
    choose_num_partitions,
    iter_text_slices,
)
from coinweir.llm.unigrams import (
    SMOOTHING_PSEUDOCOUNT,
    TokenCounts,
    split_tokens,
    token_hashes,
)
from coinweir.llm.words import ngram_hashes, lag_within_text, sum_by_text
from coinweir.session import defaults
from coinweir.workspace import stage

ORDER = 2
BITS_PER_ENTRY = 10
PRIOR_WEIGHT = 1000.0
NGRAMS_PER_SHARD = 1_000_000
MAX_BROADCAST_BYTES = 128 * 1024**2

_NGRAM_COUNT_BATCH_SIZE = 4_000_000
_SHARDS_PER_TASK = 4
_SCORING_SLICE_BYTES = SLICE_BYTES // 4


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    distinct_tokens, indices, bounds = split_tokens(texts)
    return (
        ngram_hashes(token_hashes(distinct_tokens).take(indices), bounds, order),
        bounds,
    )


def _get_distinct_keys(ngrams: list[np.ndarray]) -> np.ndarray:
    keys = np.sort(np.concatenate(ngrams))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _lookup_deduplicated(
    lookup_levels: Callable[[np.ndarray], np.ndarray], keys: np.ndarray
) -> np.ndarray:
    """Look up each distinct key once. Frequent keys are the most expensive, as each level costs one probe."""
    encoded = pa.array(keys).dictionary_encode()
    return lookup_levels(encoded.dictionary.to_numpy()).take(encoded.indices.to_numpy())


def _pack_by_shard(
    keys: np.ndarray, num_shards: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Return one row per shard with its key tags and values packed as bytes. ``keys`` must be sorted."""
    shard_ids, starts = np.unique(get_shard_ids(keys, num_shards), return_index=True)
    bounds = np.append(starts, len(keys))
    packed = {
        name: as_binaries(column, bounds)
        for name, column in {"tags": get_key_tags(keys), **values}.items()
    }
    return pa.record_batch({"shard": shard_ids, **packed})


def _repartition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    return df.repartition(
        choose_num_partitions(df, num_shards // _SHARDS_PER_TASK), "shard"
    )


def _stage_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and let Spark delete its shuffle files immediately, as they are roughly corpus-sized."""
    with defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stage(df, label)


def _unpack_array(chunks: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_numpy(zero_copy_only=False)), dtype)


def _compute_partial_counts(docs: DataFrame, order: int, num_shards: int) -> DataFrame:
    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys, counts = np.unique(keys, return_counts=True)
        return _pack_by_shard(keys, num_shards, counts=counts.astype(np.uint32))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _SCORING_SLICE_BYTES):
                buffer += _extract_ngrams(batch["text"][text_slice], order)[0]
                if sum(map(len, buffer)) >= _NGRAM_COUNT_BATCH_SIZE:
                    yield flush_counts(buffer)
        if buffer:
            yield flush_counts(buffer)

    return map_batches(
        docs.select(sanitize_text("text").alias("text")),
        count_ngrams,
        "shard bigint, tags binary, counts binary",
    )


@dataclass(frozen=True)
class _DirichletSmoothing:
    """Smooths each order with the next lower one as its prior: ``(count + weight * lower) / (context + weight)``."""

    order: int
    prior_weight: float
    smoothed_total: float
    texts: int

    def log_probabilities(
        self,
        ngrams: list[np.ndarray],
        bounds: np.ndarray,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Array:
        counts, *higher_order_counts = (
            dequantise(_lookup_deduplicated(lookup_levels, keys)) for keys in ngrams
        )
        probabilities = np.minimum(
            (counts + SMOOTHING_PSEUDOCOUNT) / self.smoothed_total, 1
        )
        for stored_counts in higher_order_counts:
            context_counts = lag_within_text(counts, bounds, self.texts)
            # An n-gram's count cannot exceed that of its prefix or suffix. Capping it removes many false positives.
            counts = np.minimum(stored_counts, np.minimum(context_counts, counts))
            probabilities = (counts + self.prior_weight * probabilities) / (
                context_counts + self.prior_weight
            )
        return pa.array(sum_by_text(np.log10(probabilities), bounds))


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model with exact counts in ``tokens`` and each filter shard's blocks in a materialized ``table``."""

    tokens: TokenCounts
    table: DataFrame
    shards: int
    smoothing: _DirichletSmoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        bits_per_entry: int = BITS_PER_ENTRY,
        prior_weight: float = PRIOR_WEIGHT,
        ngrams_per_shard: int = NGRAMS_PER_SHARD,
    ) -> "NgramModel":
        """Count all n-grams up to ``order`` without pruning. Duplicate rows are included.

        Tasks pre-aggregate their counts and shuffle them by hash range, so even a very frequent n-gram
        produces few entries per task. Each range becomes a shard sized to its contents, so the filter scales
        with the corpus and ``bits_per_entry=10`` always gives a false positive rate of about 2%.
        """
        tokens = TokenCounts.of(docs)
        num_shards = max(1, math.ceil(order * tokens.total / ngrams_per_shard))

        def build_filter_shard(group: pa.Table) -> pa.Table:
            tags, tag_indices = np.unique(
                _unpack_array(group["tags"], np.uint32), return_inverse=True
            )
            blocks = build_shard(
                tags,
                np.bincount(tag_indices, _unpack_array(group["counts"], np.uint32)),
                bits_per_entry,
            )
            return pa.table(
                {
                    "shard": group["shard"][:1],
                    "size": [len(blocks)],
                    "blocks": [blocks.tobytes()],
                }
            )

        partial_counts = _repartition_by_shard(
            _compute_partial_counts(docs, order, num_shards), num_shards
        )
        table = partial_counts.groupBy("shard").applyInArrow(
            build_filter_shard, "shard bigint, size bigint, blocks binary"
        )
        smoothing = _DirichletSmoothing(
            order, prior_weight, tokens.smoothed_total, tokens.texts
        )
        return cls(
            tokens, _stage_and_release(table, "ngram-filter"), num_shards, smoothing
        )

    def save(self, folder: str) -> None:
        """Save the model to a new ``folder``."""
        self.tokens.table.write.parquet(f"{folder}/tokens")
        self.table.write.parquet(f"{folder}/filter")
        sizes = [self.shards, self.smoothing.order]
        save_arrays(
            f"{folder}/settings", sizes=sizes, prior=[self.smoothing.prior_weight]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a saved model from ``folder``."""
        tokens = TokenCounts.of_table(
            spark.read.parquet(f"{escape_glob(folder)}/tokens")
        )
        settings = load_arrays(spark, f"{folder}/settings")
        num_shards, order = settings["sizes"].tolist()
        smoothing = _DirichletSmoothing(
            order, settings["prior"].item(), tokens.smoothed_total, tokens.texts
        )
        return cls(
            tokens,
            spark.read.parquet(f"{escape_glob(folder)}/filter"),
            num_shards,
            smoothing,
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add a ``score`` column with the log10 probability of each full text, including the end token.

        A filter of up to ``max_broadcast_bytes`` is broadcast, so texts are scored without a shuffle. A larger
        one stays sharded and the lookups are shuffled to it, with identical results. Null text is treated as
        empty, and duplicate rows get the same score. A model fitted on an empty corpus scores every text 0.
        """
        if 8 * (self.table.agg(F.sum("size")).first()[0] or 0) > max_broadcast_bytes:
            return self._score_by_routing(docs)
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            self._whole_filter()
        )
        smoothing = self.smoothing

        def score_texts(texts: pa.Array) -> pa.Array:
            return smoothing.log_probabilities(
                *_extract_ngrams(texts, smoothing.order), broadcast_filter.value.levels
            )

        score = map_texts(score_texts, "double", "text", _SCORING_SLICE_BYTES)
        return docs.select(*columns_except(docs, "score"), score.alias("score"))

    def _whole_filter(self) -> LogFrequencyFilter:
        sizes = dict(self.table.select("shard", "size").collect())
        bounds = np.cumsum([0, *(sizes.get(shard, 0) for shard in range(self.shards))])
        blocks = np.empty(bounds[-1], np.uint64)
        for shard, _, shard_bytes in self.table.toLocalIterator():
            blocks[bounds[shard] : bounds[shard + 1]] = np.frombuffer(
                shard_bytes, np.uint64
            )
        return LogFrequencyFilter(blocks, bounds)

    def _score_by_routing(self, docs: DataFrame) -> DataFrame:
        """Group rows into bundles, look up each bundle's distinct n-grams in their shards, and score the rows."""
        smoothing = self.smoothing
        num_shards = self.shards
        # Add a sanitized copy only for null or invalid UTF-8 text, so valid text is not shuffled twice.
        sanitized_text = F.when(
            ~F.is_valid_utf8("text").eqNullSafe(True), sanitize_text("text")
        ).alias("mended")
        rows = docs.select(pack_row_struct(docs, "score"), sanitized_text)

        def bundle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in map(pa.RecordBatch.to_struct_array, batches):
                bounds = np.array(
                    [
                        0,
                        *(
                            text_slice.stop
                            for text_slice in iter_text_slices(
                                _extract_texts(records), _SCORING_SLICE_BYTES
                            )
                        ),
                    ]
                )
                yield pa.record_batch({"rows": as_lists(records, bounds)})

        def build_lookup_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle_id, bundle in zip(batch["bundle"], batch["rows"]):
                    ngrams, _ = _extract_ngrams(
                        _extract_texts(bundle.values), smoothing.order
                    )
                    requests = _pack_by_shard(_get_distinct_keys(ngrams), num_shards)
                    yield requests.append_column(
                        "bundle", pa.repeat(bundle_id, len(requests))
                    )

        def score_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle, results in zip(batch["rows"], batch["answers"]):
                    scores = _score_from_lookups(
                        smoothing, _extract_texts(bundle.values), results.values
                    )
                    yield pa.record_batch(
                        {"row": bundle.values.field("row"), "score": scores}
                    )

        bundles = map_batches(
            rows, bundle_rows, StructType().add("rows", ArrayType(rows.schema))
        )
        # Materialize so the generated bundle ids are stable across task retries.
        bundles = stage(
            bundles.withColumn("bundle", F.monotonically_increasing_id()), "bundles"
        )
        lookup_requests = map_batches(
            bundles, build_lookup_requests, "shard bigint, tags binary, bundle bigint"
        )
        probe_input = self.table.drop("size").unionByName(
            lookup_requests, allowMissingColumns=True
        )
        probe_input = _repartition_by_shard(
            probe_input, num_shards
        ).sortWithinPartitions("shard", F.asc_nulls_first("bundle"))
        lookup_results = map_batches(
            probe_input, _probe_shards, "bundle bigint, shard bigint, levels binary"
        )
        lookup_results = _stage_and_release(lookup_results, "answers")
        ordered_levels = F.array_sort(F.collect_list(F.struct("shard", "levels")))[
            "levels"
        ]
        joined = bundles.hint("merge").join(
            lookup_results.groupBy("bundle").agg(ordered_levels.alias("answers")),
            "bundle",
        )
        scored = map_batches(
            joined,
            score_bundles,
            StructType([rows.schema["row"]]).add("score", "double"),
        )
        return scored.select("row.*", "score")


def _extract_texts(rows: pa.StructArray) -> pa.Array:
    return pc.coalesce(rows.field("mended"), rows.field("row").field("text"))


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run lookup requests against each filter shard. A shard's row must immediately precede its requests."""
    current_shard = None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise(
            np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
        ):
            if shard_ids[start] != current_shard:
                blocks = _unpack_array(
                    batch["blocks"][start:stop].drop_null(), np.uint64
                )
                current_shard = shard_ids[start]
                shard_filter = LogFrequencyFilter(blocks, np.array([0, len(blocks)]))
            requests = batch[start:stop].drop_columns("blocks").drop_null()
            bounds = np.concatenate(
                [[0], np.cumsum(pc.binary_length(requests["tags"]).to_numpy() // 4)]
            )
            levels = _lookup_deduplicated(
                shard_filter.levels,
                _unpack_array(requests["tags"], np.uint32).astype(np.uint64),
            )
            yield requests.select(["bundle", "shard"]).append_column(
                "levels", as_binaries(levels, bounds)
            )


def _score_from_lookups(
    smoothing: _DirichletSmoothing, texts: pa.Array, lookup_results: pa.Array
) -> pa.Array:
    """Score ``texts`` from ``lookup_results``, which holds the levels of their distinct n-grams in key order."""
    ngrams, bounds = _extract_ngrams(texts, smoothing.order)
    distinct_keys = _get_distinct_keys(ngrams)
    levels = _unpack_array(lookup_results, np.uint8)
    return smoothing.log_probabilities(
        ngrams, bounds, lambda keys: levels[np.searchsorted(distinct_keys, keys)]
    )
