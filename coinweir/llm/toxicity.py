"""Detect toxic passages as maximal-scoring segments of token log-odds.

Tokens are weighted by their log-odds between toxic and clean documents under a Dirichlet prior (Monroe et
al., 2008). The Ruzzo-Tompa algorithm (1999) finds all maximal segments, and the Karlin-Altschul (1990)
extreme-value distribution gives each one's significance relative to a clean text of the same length. A short
toxic passage therefore counts even in a long text, while length alone never makes a text toxic. Words too
rare to have their own weight fall back to their stem's weight, which catches inflected forms.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.llm.columns import with_struct_fields
from coinweir.llm.learning import fit_calibration, sample_labelled_docs, sigmoid
from coinweir.llm.saving import load_arrays, save_arrays
from coinweir.llm.tasks import (
    CHARACTER_SLICE_BYTES,
    as_lists,
    flatten_lists,
    map_batches,
    map_texts,
    iter_text_slices,
)
from coinweir.llm.words import (
    find_tokens,
    mix64,
    ngram_hashes,
    get_text_indices,
    split_characters,
    sum_by_text,
)
from coinweir.workspace import stage

MAX_EXAMPLES = 40_000
THRESHOLD = 0.5

# Dirichlet prior: the pseudocount per token, split between the classes in proportion to their total counts.
_PRIOR = 1.0
# Tokens with lower log-odds are pooled with the background tokens, regardless of frequency.
_MIN_LOG_ODDS = 2.0
_MAX_LEXICON_TOKENS = 4_000_000
_FAMILY_SHINGLE = 5
_RESULT = "struct<score:double, passages:array<struct<start:bigint, end:bigint, log_odds:double, e_value:double>>>"


def find_maximal_segments(
    positions: Sequence[int], weights: Sequence[float], gap: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal-scoring segment, in linear time.

    Tokens at the ascending ``positions`` score their positive ``weights``; all others score the negative ``gap``.
    """
    # Each entry holds the first and last position, the cumulative score before and after the segment,
    # and the index of the nearest earlier segment that starts at a lower cumulative score.
    segments: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, weight in zip(positions, weights):
        first, start_total = position, total + gap * (position - prev_position - 1)
        total = start_total + weight
        prev_position = position
        lower_index = len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index][2] >= start_total:
                lower_index = segments[lower_index][4]
            if lower_index < 0 or segments[lower_index][3] >= total:
                break
            merge_index = lower_index
            first, _, start_total, _, lower_index = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, position, start_total, total, lower_index))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in segments
    ]


class _Segments(NamedTuple):
    """Maximal segments for a batch of texts: character spans, scores and the token count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    text_sizes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """Sorted hashes of discriminative tokens and stems, their log-odds, and the log-odds for all other tokens."""

    hashes: np.ndarray
    weights: np.ndarray
    gap: float

    def _weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the log-odds of each hash, returning zero for hashes not in the lexicon."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return self.weights[indices] * (self.hashes[indices] == hashes)

    def scan(self, texts: pa.Array) -> _Segments:
        characters = split_characters(texts)
        tokens = find_tokens(characters)
        token_weights = self._weigh(tokens.hashes)
        weights = np.where(token_weights > 0, token_weights, self._weigh(tokens.stems))
        hits = np.flatnonzero(weights)
        weights, hit_bounds = weights[hits].tolist(), np.searchsorted(
            hits, tokens.bounds
        )
        positions = (hits - tokens.bounds[get_text_indices(hit_bounds)]).tolist()
        segments_by_text = [
            find_maximal_segments(positions[a:b], weights[a:b], self.gap)
            for a, b in pairwise(hit_bounds.tolist())
        ]
        bounds = np.cumsum([0, *map(len, segments_by_text)])
        first_positions, last_positions, scores = (
            np.array([segment for segments in segments_by_text for segment in segments])
            .reshape(-1, 3)
            .T
        )
        token_offsets = tokens.bounds[get_text_indices(bounds)]
        char_offsets = characters.bounds[get_text_indices(bounds)]
        starts = (
            tokens.starts[token_offsets + first_positions.astype(int)] - char_offsets
        )
        ends = tokens.ends[token_offsets + last_positions.astype(int)] - char_offsets
        return _Segments(starts, ends, scores, np.diff(tokens.bounds), bounds)


def _min_log_likelihood_gain(num_observations: int) -> float:
    """Return the log-likelihood gain a token needs to get its own weight under the Schwarz criterion (BIC)."""
    return math.log(num_observations) / 2


@dataclass(frozen=True)
class _TokenClassCounts:
    """Toxic and clean document frequencies of each candidate token or stem, with class totals over all tokens."""

    hashes: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    all_toxic: int
    all_clean: int

    def lexicon(self, without_label: int | None = None) -> _Lexicon:
        """Build the lexicon. ``without_label`` subtracts one from that class's counts for leave-one-out scoring."""
        toxic = np.maximum(self.toxic - (without_label == 1), 0)
        clean = np.maximum(self.clean - (without_label == 0), 0)
        toxic_fraction = self.all_toxic / (self.all_toxic + self.all_clean)

        def log_odds(toxic_count, clean_count):
            return np.log(toxic_count / toxic_fraction + _PRIOR) - np.log(
                clean_count / (1 - toxic_fraction) + _PRIOR
            )

        doc_freq = np.maximum(toxic + clean, 1)
        gain = toxic * np.log(np.maximum(toxic, 1) / (doc_freq * toxic_fraction))
        gain += clean * np.log(np.maximum(clean, 1) / (doc_freq * (1 - toxic_fraction)))
        weights = log_odds(toxic, clean)
        is_discriminative = (
            gain >= _min_log_likelihood_gain(self.all_toxic + self.all_clean)
        ) & (weights >= _MIN_LOG_ODDS)
        gap = log_odds(
            self.all_toxic - toxic[is_discriminative].sum(),
            self.all_clean - clean[is_discriminative].sum(),
        )
        return _Lexicon(
            self.hashes[is_discriminative], weights[is_discriminative], float(gap)
        )


@dataclass(frozen=True)
class _ExtremeValueLaw:
    """Null distribution of segment scores.

    A clean text of n tokens is expected to contain ``n * exp(log_rate - decay * s)`` segments scoring at least s.
    """

    log_rate: float = 0.0
    decay: float = 1.0

    @classmethod
    def fit(cls, clean_scores: np.ndarray, clean_tokens: int) -> "_ExtremeValueLaw":
        """Fit an exponential tail to the upper half of the scores.

        One pseudo-observation shrinks the estimate towards its theoretical value.
        """
        tail_threshold = (
            float(np.median(clean_scores)) if len(clean_scores) else _MIN_LOG_ODDS
        )
        excesses = clean_scores[clean_scores >= tail_threshold] - tail_threshold
        # Independent tokens would give a decay of 1; token burstiness makes the tail heavier.
        decay = min(1.0, (len(excesses) + 1) / (excesses.sum() + 1))
        return cls(
            math.log((len(excesses) + 1) / (clean_tokens + 1)) + decay * tail_threshold,
            decay,
        )

    def log_e_values(
        self, scores: np.ndarray, text_sizes: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        return (
            np.log(text_sizes[get_text_indices(bounds)])
            + self.log_rate
            - self.decay * scores
        )


def _log_total_surprisal(log_e_values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the segment surprisals ``log(1 + 1 / E)`` per text and return ``log1p`` of each total."""
    return np.log1p(sum_by_text(np.logaddexp(0, -log_e_values), bounds))


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate by MinHash and label; otherwise every word of a frequently copied toxic text would look toxic."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        tokens = find_tokens(split_characters(texts))
        shingles = mix64(
            ngram_hashes(tokens.hashes, tokens.bounds, _FAMILY_SHINGLE)[-1]
        ).view(np.int64)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, get_text_indices(tokens.bounds), shingles)
        return pa.array(min_hashes)

    hashed_examples = examples.withColumn(
        "family", map_texts(compute_min_hashes, "bigint", "text", CHARACTER_SLICE_BYTES)
    )
    return (
        hashed_examples.groupBy("family", "label")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .drop("family")
    )


def _count_tokens_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 4 * CHARACTER_SLICE_BYTES):
            tokens = find_tokens(split_characters(batch["text"][chunk]))
            text_indices = get_text_indices(tokens.bounds)
            _, deduped_indices = np.unique(
                tokens.hashes + text_indices.view(np.uint64), return_index=True
            )
            hashes, first_indices, inverse = np.unique(
                tokens.hashes[deduped_indices], return_index=True, return_inverse=True
            )
            stems = tokens.stems[deduped_indices[first_indices]].view(np.int64)
            labels = batch["label"][chunk].to_numpy()[text_indices[deduped_indices]]
            clean, toxic = (
                np.bincount(2 * inverse + labels, minlength=2 * len(hashes))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {
                    "token": hashes.view(np.int64),
                    "stem": stems,
                    "toxic": toxic,
                    "clean": clean,
                }
            )


def _stem_counts(counts: DataFrame) -> DataFrame:
    """Aggregate token counts by stem.

    The largest toxic count is excluded so that a single toxic word can't inflate others with the same stem.
    """
    return counts.groupBy(F.col("stem").alias("token")).agg(
        (F.sum("toxic") - F.max("toxic")).alias("toxic"), F.sum("clean").alias("clean")
    )


def _collect_token_counts(examples: DataFrame) -> _TokenClassCounts | None:
    partial_counts = map_batches(
        examples,
        _count_tokens_by_class,
        "token bigint, stem bigint, toxic bigint, clean bigint",
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = stage(partial_counts.groupBy("token", "stem").agg(*sums), "tokens")
    all_toxic, all_clean, vocab_size = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not all_toxic or not all_clean:
        return None
    # Tokens that fail these bounds can't qualify for any lexicon, so filter them out before collecting.
    can_meet_gain = F.col("toxic") * math.log1p(
        all_clean / all_toxic
    ) >= _min_log_likelihood_gain(all_toxic + all_clean)
    can_meet_log_odds = (
        F.col("toxic") / all_toxic
        >= math.exp(_MIN_LOG_ODDS) * (F.col("clean") - 1) / all_clean
    )
    candidates = (
        counts.drop("stem")
        .unionByName(_stem_counts(counts))
        .filter(can_meet_gain & can_meet_log_odds)
    )
    if (
        2 * vocab_size > _MAX_LEXICON_TOKENS
        and candidates.count() > _MAX_LEXICON_TOKENS
    ):
        raise ValueError(
            "The lexicon would be too large to broadcast; lower max_examples."
        )
    table = candidates.toArrow()
    hashes = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    toxic = table["toxic"].to_numpy()[order]
    clean = table["clean"].to_numpy()[order]
    return _TokenClassCounts(hashes[order], toxic, clean, all_toxic, all_clean)


def _leave_one_out_scores(
    examples: DataFrame, token_counts: _TokenClassCounts, label: int
) -> DataFrame:
    """Compute segment scores for the examples with ``label``, excluding each example's own counts from the lexicon."""
    lexicon = examples.sparkSession.sparkContext.broadcast(
        token_counts.lexicon(without_label=label)
    )

    def scan(texts: pa.Array) -> pa.Array:
        segments = lexicon.value.scan(texts)
        return pa.StructArray.from_arrays(
            [segments.text_sizes, as_lists(segments.scores, segments.bounds)],
            ["size", "scores"],
        )

    scan_result = map_texts(
        scan, "struct<size:bigint, scores:array<double>>", "text", CHARACTER_SLICE_BYTES
    )
    scored = with_struct_fields(
        examples.filter(F.col("label") == label), scan_result, "size", "scores"
    )
    return scored.select("label", "size", "scores", F.xxhash64("text").alias("order"))


@dataclass(frozen=True)
class ToxicityScanner:
    """Toxicity model: a lexicon, a null distribution of segment scores and a linear calibration to log-odds."""

    lexicon: Broadcast
    law: _ExtremeValueLaw = _ExtremeValueLaw()
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityScanner":
        """Train on at most ``max_examples`` rows from :func:`sample_labelled_docs`, where label 1 means toxic.

        Tokens are counted on the executors. The null distribution and calibration are fitted on leave-one-out
        scores. If no token discriminates between the labels (e.g. only one label occurs), every text scores 0.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast
        examples = stage(
            _drop_near_duplicates(sample_labelled_docs(docs, labels, max_examples)),
            "examples",
        )
        token_counts = _collect_token_counts(examples)
        lexicon = (
            token_counts.lexicon()
            if token_counts
            else _Lexicon(np.empty(0, np.uint64), np.empty(0), 0.0)
        )
        if not len(lexicon.hashes):
            return cls(broadcast(lexicon))

        clean, toxic = (
            _leave_one_out_scores(examples, token_counts, label) for label in (0, 1)
        )
        scored = (
            clean.union(toxic)
            .toArrow()
            .sort_by([("label", "ascending"), ("order", "ascending")])
        )
        targets = scored["label"].to_numpy()
        text_sizes = scored["size"].to_numpy()
        scores, bounds = flatten_lists(scored["scores"].combine_chunks())
        scores = scores.to_numpy()
        null_distribution = _ExtremeValueLaw.fit(
            scores[targets[get_text_indices(bounds)] == 0],
            text_sizes[targets == 0].sum(),
        )
        log_surprisal = _log_total_surprisal(
            null_distribution.log_e_values(scores, text_sizes, bounds), bounds
        )
        return cls(
            broadcast(lexicon),
            null_distribution,
            *fit_calibration(log_surprisal, targets),
        )

    def save(self, folder: str) -> None:
        """Save the scanner to ``folder``, which must not already exist."""
        lexicon = self.lexicon.value
        params = [
            lexicon.gap,
            self.law.log_rate,
            self.law.decay,
            self.slope,
            self.intercept,
        ]
        save_arrays(
            folder,
            hashes=lexicon.hashes.view(np.int64),
            weights=lexicon.weights,
            numbers=params,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityScanner":
        """Load a saved scanner from ``folder``."""
        arrays = load_arrays(spark, folder)
        gap, log_rate, decay, slope, intercept = arrays["numbers"].tolist()
        lexicon = _Lexicon(arrays["hashes"].view(np.uint64), arrays["weights"], gap)
        return cls(
            spark.sparkContext.broadcast(lexicon),
            _ExtremeValueLaw(log_rate, decay),
            slope,
            intercept,
        )

    def _judge(self, max_e_value: float) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            segments = self.lexicon.value.scan(texts)
            log_e_values = self.law.log_e_values(
                segments.scores, segments.text_sizes, segments.bounds
            )
            scores = sigmoid(
                self.slope * _log_total_surprisal(log_e_values, segments.bounds)
                + self.intercept
            )
            e_values = np.exp(log_e_values)
            fields = {
                "start": segments.starts,
                "end": segments.ends,
                "log_odds": segments.scores,
                "e_value": e_values,
            }
            significant = np.flatnonzero(e_values <= max_e_value)
            passages = pa.record_batch(fields).take(significant).to_struct_array()
            passages_by_text = as_lists(
                passages, np.searchsorted(significant, segments.bounds)
            )
            return pa.StructArray.from_arrays(
                [scores, passages_by_text], ["score", "passages"]
            )

        return map_texts(score_texts, _RESULT, "text", CHARACTER_SLICE_BYTES)

    def score(self, docs: DataFrame, max_e_value: float = 0.05) -> DataFrame:
        """Add each row's toxicity probability as ``score``, along with its significant ``passages``.

        Each passage has a zero-based character span from ``start`` to ``end`` (exclusive), its ``log_odds``
        and an ``e_value`` of at most ``max_e_value``. The E-value is the expected number of segments scoring
        at least as high in a clean text of the same length.

        Texts are scanned whole, without a shuffle. Null and empty texts score the same as texts with no
        lexicon matches, and duplicate rows get identical scores.
        """
        return with_struct_fields(docs, self._judge(max_e_value), "score", "passages")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._judge(max_e_value=0)["score"] < threshold)
