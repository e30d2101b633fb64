"""Exact corpus token counts and the unigram baseline score for evaluating more complex models.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending one end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coinweir.llm.columns import pack_row_struct
from coinweir.llm.tasks import (
    SLICE_BYTES,
    as_lists,
    map_batches,
    map_texts,
    sanitize_text,
    iter_text_slices,
)
from coinweir.llm.words import Words, split_words, sum_by_text
from coinweir.operators.joins import skew_join
from coinweir.workspace import stage

SMOOTHING_PSEUDOCOUNT = 0.1
MAX_BROADCAST_TOKENS = 500_000

# Words are never empty, so the end token can't collide with a real word.
_END_TOKEN = ""
_MAX_BROADCAST_TOKEN_LENGTH = 64


def split_tokens(texts: pa.Array) -> Words:
    """Tokenize a batch of texts. The end token is the last entry of ``distinct``."""
    words, indices, bounds = split_words(pc.ascii_lower(texts))
    vocab = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
    return Words(
        vocab,
        np.insert(indices, bounds[1:], len(words)),
        bounds + np.arange(len(bounds)),
    )


def token_hashes(tokens: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each token."""
    encoded = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class _CommonTokens:
    """Tokens and counts sorted by hash, so workers can use binary search instead of building a hash table."""

    def __init__(self, table: pa.Table):
        tokens = table["token"].combine_chunks()
        hashes = token_hashes(tokens)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._tokens = tokens.take(order)
        self._counts = table["count"].to_numpy()[order]

    def counts_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or zero if not found. Strings are compared to guard against hash collisions."""
        if not len(self._hashes):
            return np.zeros(len(tokens), np.int64)
        indices = np.searchsorted(self._hashes[:-1], token_hashes(tokens))
        return self._counts[indices] * pc.equal(
            self._tokens.take(indices), tokens
        ).to_numpy(zero_copy_only=False)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
            tokens = split_tokens(batch["text"][chunk])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.indices)}
            )
    # Release unused Arrow buffers, since this worker is reused and will hold the model next.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenCounts:
    """A materialized ``table`` of ``token`` and ``count``, with total token, distinct token and text counts."""

    table: DataFrame
    total: int
    distinct: int
    texts: int

    @classmethod
    def of(cls, docs: DataFrame) -> "TokenCounts":
        """Count tokens across all rows. A null or empty text contributes only the end token."""
        partial_counts = map_batches(
            docs.select(sanitize_text("text").alias("text")),
            _count_tokens,
            "token string, count bigint",
        )
        return cls.of_table(
            stage(
                partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
                "token-counts",
            )
        )

    @classmethod
    def of_table(cls, table: DataFrame) -> "TokenCounts":
        """Build an instance from a materialized table of token counts."""
        totals = table.agg(
            F.sum("count"),
            F.count("*"),
            F.sum(F.when(F.col("token") == _END_TOKEN, F.col("count"))),
        ).first()
        return cls(table, *(total or 0 for total in totals))

    @property
    def smoothed_total(self) -> float:
        """The total count plus ``SMOOTHING_PSEUDOCOUNT`` for each distinct token and one out-of-vocabulary bucket."""
        return self.total + SMOOTHING_PSEUDOCOUNT * (self.distinct + 1)

    def _commonest(self, limit: int) -> pa.Table:
        """Collect up to ``limit`` of the most frequent short tokens, bucketing by log2 count to avoid a sort."""
        short_tokens = self.table.filter(
            F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
        )
        count_bucket = F.floor(F.log2("count"))
        if self.distinct > limit:
            for bucket, bucket_size in sorted(
                short_tokens.groupBy(count_bucket).count().collect(), reverse=True
            ):
                limit -= bucket_size
                if limit < 0:
                    return short_tokens.filter(count_bucket > bucket).toArrow()
        return short_tokens.toArrow()

    def score(
        self, docs: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ) -> DataFrame:
        """Replace each row's ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, its exact log10 probability.

        Up to ``max_broadcast_tokens`` frequent tokens are broadcast for map-side lookup, which keeps hot keys
        out of the join that resolves the remaining tokens. The limit doesn't affect the result. Null text is
        treated as empty, and each row is scored independently of its id.
        """
        common_tokens = docs.sparkSession.sparkContext.broadcast(
            _CommonTokens(self._commonest(max_broadcast_tokens))
        )

        def look_up_tokens(texts: pa.Array) -> pa.Array:
            vocab, indices, bounds = split_tokens(texts)
            counts = common_tokens.value.counts_of(vocab)
            unmatched = np.flatnonzero(counts[indices] == 0)
            gains = sum_by_text(
                np.log10(1 + counts / SMOOTHING_PSEUDOCOUNT)[indices], bounds
            )
            unmatched_by_text = as_lists(
                vocab.take(indices[unmatched]), np.searchsorted(unmatched, bounds)
            )
            return pa.StructArray.from_arrays(
                [np.diff(bounds), gains, unmatched_by_text],
                ["n_tokens", "gain", "rest"],
            )

        lookup_result = map_texts(
            look_up_tokens,
            "struct<n_tokens:bigint, gain:double, rest:array<string>>",
            "text",
            SLICE_BYTES // 2,
        )
        partial_scores = docs.select(
            pack_row_struct(docs, "text", "n_tokens", "n_known", "base_score"),
            lookup_result.alias("found"),
        )
        # Materialize so that the generated row ids are stable across task retries.
        partial_scores = stage(
            partial_scores.select(
                "row", "found.*", F.monotonically_increasing_id().alias("number")
            ),
            "lookups",
        )
        remaining_scores = (
            skew_join(
                partial_scores.select("number", F.explode("rest").alias("token")).hint(
                    "merge"
                ),
                self.table,
                ["token"],
            )
            .groupBy("number")
            .agg(
                F.count("*").alias("rest_known"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING_PSEUDOCOUNT)).alias(
                    "rest_gain"
                ),
            )
        )
        all_unknown_score = F.col("n_tokens") * math.log10(
            SMOOTHING_PSEUDOCOUNT / self.smoothed_total
        )
        return (
            partial_scores.withColumn("rest", F.array_size("rest"))
            .join(remaining_scores, "number", "left")
            .select(
                "row.*",
                "n_tokens",
                (F.col("n_tokens") - F.col("rest") + F.zeroifnull("rest_known")).alias(
                    "n_known"
                ),
                (all_unknown_score + F.col("gain") + F.zeroifnull("rest_gain")).alias(
                    "base_score"
                ),
            )
        )
