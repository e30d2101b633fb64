"""Rank documents by quality with a Bradley-Terry model and filter them at a corpus quantile.

Each text has a strength that is linear in its features. Text A is preferred to text B with probability
``sigmoid(strength_a - strength_b)``. The features are purely structural, so no language or topic is favoured.
"""

import math
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.llm.columns import columns_except
from coinweir.llm.learning import (
    draw,
    fit_calibration,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
    join_texts,
)
from coinweir.llm.saving import load_arrays, save_arrays
from coinweir.llm.tasks import CHARACTER_SLICE_BYTES, as_lists, map_texts
from coinweir.llm.words import (
    Characters,
    Tokens,
    build_character_table,
    find_tokens,
    ngram_hashes,
    get_text_indices,
    lag_within_text,
    split_characters,
    sum_by_text,
)
from coinweir.workspace import stage

MAX_EXAMPLES = 20_000
NUM_TRAINING_PAIRS = 40_000
SCORE_AT_THRESHOLD = 0.3

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_BREAK, _SENTENCE_END, _CLAUSE_MARK, _SYMBOL = (
    _KINDS
) = range(8)
_NUM_WORD_LENGTH_BINS = 12
_REPEAT_ORDER = 3
_NUM_FEATURES = 2 * (len(_KINDS) ** 2 + _NUM_WORD_LENGTH_BINS + _REPEAT_ORDER + 1) + 1
_RIDGE_PER_PAIR = 1e-3
# Quantiles are exact after rounding strengths down into at most 51,201 histogram bins.
_STEPS_PER_UNIT = 128
_MAX_STRENGTH = 200
_PRIOR_EM_STEPS = 50


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if char.isspace():
        return _LINE_BREAK if char in "\r\n" else _SPACE
    if char in ".!?。！？":
        return _SENTENCE_END
    return (
        _CLAUSE_MARK
        if char in ",;:'\"()，、" or category in ("Pd", "Pi", "Pf")
        else _SYMBOL
    )


@cache
def _build_char_class_table() -> np.ndarray:
    return build_character_table(_classify_char, np.uint8)


def _compute_frequencies(
    values: np.ndarray, bounds: np.ndarray, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        get_text_indices(bounds) * num_bins + values,
        minlength=(len(bounds) - 1) * num_bins,
    )
    return counts.reshape(-1, num_bins) / np.maximum(np.diff(bounds), 1)[:, None]


def _compute_char_class_bigram_frequencies(characters: Characters) -> np.ndarray:
    """Return the relative frequency of each character class bigram in each text."""
    char_classes = _build_char_class_table()[characters.codes]
    return _compute_frequencies(
        np.roll(char_classes, 1) * len(_KINDS) + char_classes,
        characters.bounds,
        len(_KINDS) ** 2,
    )


def _compute_repetition_ratios(tokens: Tokens) -> np.ndarray:
    """Return each text's fraction of words that repeat the previous word, and of duplicate n-grams per order."""
    counts = [
        sum_by_text(
            tokens.hashes == lag_within_text(tokens.hashes, tokens.bounds, 0),
            tokens.bounds,
        )
    ]
    text_bits = get_text_indices(tokens.bounds).view(np.uint64) << 44
    for hashes in ngram_hashes(tokens.hashes, tokens.bounds, _REPEAT_ORDER):
        sorted_keys = np.sort(text_bits | (hashes >> 20))
        counts.append(
            sum_by_text(
                sorted_keys == lag_within_text(sorted_keys, tokens.bounds, 0),
                tokens.bounds,
            )
        )
    return np.column_stack(counts) / np.maximum(np.diff(tokens.bounds), 1)[:, None]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text: character class bigrams, word lengths, repetition and word count."""
    characters = split_characters(texts)
    tokens = find_tokens(characters)
    length_bins = np.minimum(tokens.ends - tokens.starts, _NUM_WORD_LENGTH_BINS) - 1
    ratios = np.hstack(
        [
            _compute_char_class_bigram_frequencies(characters),
            _compute_frequencies(length_bins, tokens.bounds, _NUM_WORD_LENGTH_BINS),
            _compute_repetition_ratios(tokens),
        ]
    )
    # Including each ratio and its square root lets the linear model learn non-monotonic effects.
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(np.diff(tokens.bounds)) / 10]
    )


def _collect_features(
    sample: DataFrame, key_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``key_column`` and the text features of a bounded sample to the driver."""

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return as_lists(
            extract_text_features(texts).astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * _NUM_FEATURES,
        )

    table = sample.select(
        key_column,
        map_texts(extract_feature_lists, "array<float>", "text", CHARACTER_SLICE_BYTES),
    ).toArrow()
    return table[key_column].to_numpy(), table[
        1
    ].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)


def fit_bradley_terry(
    features: np.ndarray, preferred: np.ndarray, other: np.ndarray, counts=1
) -> np.ndarray:
    """Fit weights by logistic regression on the feature differences of row index pairs, weighted by ``counts``."""
    # The added constant prevents scaling from amplifying near-constant features.
    scale = features.std(axis=0) + 0.02
    differences = features[preferred]
    differences -= features[other]
    differences /= scale
    return (
        fit_logistic(
            differences,
            np.ones(len(differences)),
            _RIDGE_PER_PAIR * len(differences),
            counts,
        )
        / scale
    )


def _estimate_low_quality_prior(log_odds: np.ndarray, counts: np.ndarray) -> float:
    """Estimate the fraction of low-quality texts by expectation-maximisation (Saerens et al., 2002)."""
    prior = 0.5
    for _ in range(_PRIOR_EM_STEPS):
        posteriors = sigmoid(math.log(prior / (1 - prior)) - log_odds)
        prior = np.clip(np.average(posteriors, weights=counts), 1e-15, 1 - 1e-15)
    return prior


@dataclass(frozen=True)
class QualityRanker:
    """Feature ``weights`` and a linear calibration from strength to log-odds of high quality, assuming equal priors.

    A ranker without weights cannot distinguish texts: every strength is 0 and all rows are kept.
    """

    weights: np.ndarray | float = 0.0
    slope: float = 1.0
    intercept: float = math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        pairs: int = NUM_TRAINING_PAIRS,
    ) -> "QualityRanker":
        """Fit on ``pairs`` pairwise preferences, each ranking a text labelled 1 above one labelled 0.

        Pairs are drawn from at most ``max_examples`` rows from :func:`sample_labelled_docs`, after deduplication.
        Only the sample's labels and features are collected. If either class is missing, the ranker has no weights.
        """
        targets, features = _collect_features(
            sample_labelled_docs(docs, labels, max_examples), "label"
        )
        if len(set(targets)) < 2:
            return cls()
        examples = np.unique(
            np.column_stack([targets.astype(np.float32), features]), axis=0
        )
        targets = examples[:, 0].astype(int)
        features = examples[:, 1:].astype(float)
        random_choice = np.random.default_rng(0).choice
        weights = fit_bradley_terry(
            features,
            random_choice(np.flatnonzero(targets), pairs),
            random_choice(np.flatnonzero(targets == 0), pairs),
        )
        slope, intercept = fit_calibration(features @ weights, targets)
        prior_log_odds = math.log(targets.mean() / (1 - targets.mean()))
        return (
            cls(weights, slope, intercept - prior_log_odds) if slope > 1e-6 else cls()
        )

    @classmethod
    def from_preferences(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = NUM_TRAINING_PAIRS,
    ) -> "QualityRanker":
        """Fit on at most ``max_pairs`` distinct preferences, each ranking ``preferred_id`` above ``other_id``.

        Duplicate and conflicting preferences are allowed. Those that reference an unknown document are ignored.
        Preferences define no absolute quality level, so the ranker is calibrated to even odds at the median judged text.
        """
        sampled_pairs = stage(
            draw(
                preferences.groupBy("preferred_id", "other_id").count().dropna(),
                max_pairs,
            ),
            "preferences",
        )
        referenced_ids = sampled_pairs.selectExpr(
            "explode(array(preferred_id, other_id)) AS doc_id"
        ).distinct()
        doc_ids, features = _collect_features(
            join_texts(docs, referenced_ids).orderBy("doc_id"), "doc_id"
        )
        pair_counts = np.array(sorted(sampled_pairs.collect()), np.int64).reshape(-1, 3)
        pair_counts = pair_counts[np.isin(pair_counts[:, :2], doc_ids).all(axis=1)]
        if not len(pair_counts):
            return cls()
        preferred, other = np.searchsorted(doc_ids, pair_counts[:, :2].T)
        weights = fit_bradley_terry(
            features.astype(float), preferred, other, counts=pair_counts[:, 2]
        )
        return cls(weights, intercept=-float(np.median(features @ weights)))

    def save(self, folder: str) -> None:
        """Save the ranker to a new ``folder``."""
        save_arrays(
            folder,
            weights=np.atleast_1d(self.weights),
            line=[self.slope, self.intercept],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityRanker":
        """Load a saved ranker from ``folder``."""
        params = load_arrays(spark, folder)
        return cls(params["weights"], *params["line"].tolist())

    def strength(self, text: Column | str = "text") -> Column:
        """Return the Bradley-Terry strength of the full text. Null is treated as empty."""
        weights = self.weights

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.clip(
                    (extract_text_features(texts) * weights).sum(axis=1),
                    -_MAX_STRENGTH,
                    _MAX_STRENGTH,
                )
            )

        return map_texts(compute_strengths, "double", text, CHARACTER_SLICE_BYTES)

    def cut(self, strengths: DataFrame, reject_share: float | None = None) -> float:
        """Return the ``strength`` threshold at the ``reject_share`` quantile. Ties fall on the same side.

        ``reject_share`` defaults to the estimated fraction of low-quality texts in these rows, regardless of
        the class balance of the training data. An already clean corpus therefore loses very few rows.
        """
        histogram = (
            strengths.groupBy(F.floor(F.col("strength") * _STEPS_PER_UNIT))
            .count()
            .collect()
        )
        if not histogram:
            return 0.0
        bins, counts = np.array(sorted(histogram)).T
        if reject_share is None:
            reject_share = _estimate_low_quality_prior(
                self.slope * (bins + 0.5) / _STEPS_PER_UNIT + self.intercept, counts
            )
        midpoints = (bins[:-1] + 1 + bins[1:]) / 2
        thresholds = np.concatenate(
            [[bins[0] - _STEPS_PER_UNIT], midpoints, [bins[-1] + _STEPS_PER_UNIT]]
        )
        cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
        return float(thresholds[np.abs(cdf - reject_share).argmin()] / _STEPS_PER_UNIT)

    def score(
        self,
        docs: DataFrame,
        reject_share: float | None = None,
        score_at_threshold: float = SCORE_AT_THRESHOLD,
    ) -> DataFrame:
        """Replace ``text`` with its ``strength`` and a ``score`` from 0 to 1 that increases with strength.

        The score equals ``score_at_threshold`` at the threshold from :meth:`cut`. Null and empty texts get the
        same score. Duplicate rows are each scored and each count towards the quantile.
        """
        other_columns = columns_except(docs, "text", "strength", "score")
        strengths = stage(
            docs.select(*other_columns, self.strength().alias("strength")), "strengths"
        )
        odds_against = F.exp(
            self.slope * (self.cut(strengths, reject_share) - F.col("strength"))
        )
        return strengths.withColumn(
            "score",
            score_at_threshold
            / (score_at_threshold + (1 - score_at_threshold) * odds_against),
        )

    def drop_poor(
        self, docs: DataFrame, reject_share: float | None = None
    ) -> DataFrame:
        """Return rows at or above the :meth:`cut` threshold, unchanged. Texts are read twice to avoid shuffling them."""
        return docs.filter(
            self.strength()
            >= self.cut(docs.select(self.strength().alias("strength")), reject_share)
        )
