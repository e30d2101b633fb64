"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Each model assigns a probability to every subword piece (Kudo, "Subword Regularization", 2018). A text's
likelihood is the sum over all its segmentations. Pieces never span whitespace, so the sum factorizes over words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.llm.columns import with_struct_fields
from coinweir.llm.lattice import Lattice, PieceTrie
from coinweir.llm.learning import deterministic_uniform
from coinweir.llm.saving import load_arrays, save_arrays
from coinweir.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    map_texts,
    sanitize_text,
    iter_text_slices,
)
from coinweir.llm.words import (
    Words,
    bounds_after_removal,
    get_text_indices,
    split_words,
    sum_by_text,
)
from coinweir.workspace import stage

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 4000
ITERATIONS = 3
MAX_LANGUAGES = 512

_SMOOTHING_PSEUDOCOUNT = 0.01
# Fraction of a text's words that may come from any language, such as names and quotations.
_FOREIGN_WORD_PROBABILITY = 0.1
_LATTICE_BYTES = 32 * 1024


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, trimming non-letters from both ends and dropping words with no letters."""
    unique_words, indices, bounds = split_words(texts)
    normalized = pc.utf8_lower(unique_words)
    has_non_letters = pc.invert(pc.utf8_is_alpha(normalized))
    trimmed = pc.replace_substring_regex(
        normalized.filter(has_non_letters), r"^\PL+|[^\pL\pM]+$", ""
    )
    normalized = pc.replace_with_mask(
        normalized, has_non_letters, pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    ).dictionary_encode()
    indices = normalized.indices.fill_null(-1).to_numpy()[indices]
    return Words(
        normalized.dictionary,
        indices[indices >= 0],
        bounds_after_removal(indices < 0, bounds),
    )


def _apply_foreign_word_smoothing(word_log_likelihoods: np.ndarray) -> np.ndarray:
    """Limit each word's influence so that a short quotation in another script cannot dominate the prediction."""
    ratios = np.exp(
        word_log_likelihoods - word_log_likelihoods.max(axis=1, keepdims=True)
    )
    return np.log(
        (1 - _FOREIGN_WORD_PROBABILITY) * ratios
        + _FOREIGN_WORD_PROBABILITY * ratios.mean(axis=1, keepdims=True)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            unique_words, indices, bounds = extract_normalized_words(
                batch["text"][chunk]
            )
            keys = (
                indices.astype(np.int64) * MAX_LANGUAGES
                + batch["language"][chunk].to_numpy()[get_text_indices(bounds)]
            )
            keys, counts = np.unique(keys, return_counts=True)
            word_ids, language_ids = np.divmod(keys, MAX_LANGUAGES)
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "word": unique_words.take(word_ids),
                    "count": counts,
                }
            )


def _run_em_step(
    word_counts: DataFrame, trie: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximization step, collecting only one count per piece and language to the driver."""
    broadcast_log_probs = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_log_probs = broadcast_log_probs.value
        expected_counts = np.zeros(current_log_probs.size)
        for batch in batches:
            for chunk in iter_text_slices(batch["word"], _LATTICE_BYTES):
                lattice = Lattice(trie.value, batch["word"][chunk])
                language_ids, counts = (
                    batch[name][chunk].to_numpy()[lattice.words]
                    for name in ("language", "count")
                )
                flat_indices = (
                    lattice.pieces * current_log_probs.shape[1] + language_ids
                )
                np.add.at(
                    expected_counts,
                    flat_indices,
                    counts * lattice.usage(current_log_probs.ravel()[flat_indices]),
                )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "expected": expected_counts[nonzero_indices]}
        )

    partial_counts = map_batches(
        word_counts, compute_expected_counts, "cell bigint, expected double"
    )
    total_counts = (
        partial_counts.groupBy("cell")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    broadcast_log_probs.unpersist()
    counts = np.full(log_probs.shape, _SMOOTHING_PSEUDOCOUNT)
    counts.ravel()[total_counts["cell"].to_numpy()] += total_counts[
        "expected"
    ].to_numpy()
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A unigram language classifier. ``log_chances`` holds log probabilities with shape (pieces, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    trie: Broadcast
    log_chances: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Sequence[bytes],
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        iterations: int = ITERATIONS,
    ) -> "LanguageIdentifier":
        """Estimate the probabilities of ``pieces`` from rows with a non-null ``lang``.

        Languages with more than ``examples_per_language`` rows are uniformly downsampled to about that many
        full texts; priors use all labelled rows. More than ``MAX_LANGUAGES`` languages raises ``ValueError``.
        This bounds the model size, which is four bytes per piece and language.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast
        labelled_docs = docs.filter(F.col("lang").isNotNull())
        doc_counts = dict(
            labelled_docs.groupBy("lang")
            .count()
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values.")
        trie = broadcast(PieceTrie(pieces))
        log_probs = np.full(
            (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
        )
        if doc_counts:
            language_id = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
            sample_fractions = F.lit(
                [examples_per_language / count for count in doc_counts.values()]
            )
            sampled_docs = labelled_docs.filter(
                deterministic_uniform("doc_id", "text")
                < F.get(sample_fractions, language_id.cast("int"))
            )
            examples = sampled_docs.select(
                language_id.alias("language"), sanitize_text("text").alias("text")
            )
            partial_counts = map_batches(
                examples, _count_words, "language bigint, word string, count bigint"
            )
            word_counts = stage(
                partial_counts.groupBy("language", "word").agg(
                    F.sum("count").alias("count")
                ),
                "words",
            )
            for _ in range(iterations):
                log_probs = _run_em_step(word_counts, trie, log_probs)
        return cls(
            list(doc_counts),
            np.log(list(doc_counts.values())),
            trie,
            broadcast(log_probs),
        )

    def save(self, folder: str) -> None:
        """Save the model parameters to a new ``folder``. The vocabulary is not saved."""
        languages = pa.array(self.languages, pa.string())
        log_probs = self.log_chances.value.ravel()
        save_arrays(
            folder,
            languages=languages,
            log_priors=self.log_priors,
            log_chances=log_probs,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, pieces: Sequence[bytes]
    ) -> "LanguageIdentifier":
        """Load a model from ``folder``. ``pieces`` must be the vocabulary it was fitted with."""
        arrays = load_arrays(spark, folder)
        broadcast = spark.sparkContext.broadcast
        log_probs = arrays["log_chances"].reshape(len(pieces), len(arrays["languages"]))
        trie = broadcast(PieceTrie(pieces))
        return cls(
            arrays["languages"].tolist(),
            arrays["log_priors"],
            trie,
            broadcast(log_probs),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        unique_words, indices, bounds = extract_normalized_words(texts)
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(unique_words):
            lattices = (
                Lattice(self.trie.value, unique_words[chunk])
                for chunk in iter_text_slices(unique_words, _LATTICE_BYTES)
            )
            log_probs = self.log_chances.value
            word_log_likelihoods = np.vstack(
                [
                    lattice.log_likelihoods(log_probs.take(lattice.pieces, axis=0))
                    for lattice in lattices
                ]
            )
            smoothed_by_language = _apply_foreign_word_smoothing(word_log_likelihoods).T
            text_log_likelihoods = np.column_stack(
                [
                    sum_by_text(word_scores.take(indices), bounds)
                    for word_scores in smoothed_by_language
                ]
            )
            has_letters = np.diff(bounds) > 0
            log_joint = text_log_likelihoods[has_letters] + self.log_priors
            predicted_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of each full text, and ``score``, its posterior probability.

        Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with score 0, as do
        all texts if the model has no languages. Duplicate rows get the same prediction. No shuffle is needed.
        """
        # Memory grows with distinct words times languages, so use smaller slices when there are more languages.
        max_slice_bytes = 2 * SLICE_BYTES // (1 + len(self.languages) // 32)
        prediction = map_texts(
            self._identify,
            "struct<lang_pred:string, score:double>",
            "text",
            max_slice_bytes,
        )
        return with_struct_fields(docs, prediction, "lang_pred", "score")
