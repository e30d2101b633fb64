import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinweir.llm import bloom, queries
from coinweir.llm.ngram_model import NgramModel
from coinweir.llm.unigrams import TokenCounts
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, PLAIN_WORDS, make_edge_case_rows, prose


def reference_tokens(text: str | None) -> list[str | None]:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def reference_ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [0] * (order - 1) + reference_tokens(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def reference_scores(
    train_texts: list, texts: list, order: int, prior_weight: float
) -> dict:
    """Score texts with a reference n-gram model that quantises counts held in a dictionary."""
    counts = Counter(
        ngram[-n:]
        for text in train_texts
        for ngram in reference_ngrams(text, order)
        for n in range(1, order + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def get_quantised_count(ngram: tuple) -> float:
        if ngram[-1] == 0:
            return len(train_texts)
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2
            if ngram in counts
            else 0
        )

    def compute_prob(
        ngram: tuple,
        total: float = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1),
    ) -> float:
        if len(ngram) == 1:
            return (get_quantised_count(ngram) + 0.1) / total
        return (get_quantised_count(ngram) + prior_weight * compute_prob(ngram[1:])) / (
            get_quantised_count(ngram[:-1]) + prior_weight
        )

    return {
        text: sum(
            math.log10(compute_prob(ngram)) for ngram in reference_ngrams(text, order)
        )
        for text in texts
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        *make_edge_case_rows(),
        *((doc_id, prose(rng, 80)) for doc_id in range(40)),
        (40, "x" * 100),
        (41, "x" * 100),
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**40)
    blocks = bloom.build_shard(keys, counts, bits_per_entry=10)
    bloom_filter = bloom.LogFrequencyFilter(blocks, np.array([0, len(blocks)]))
    level_errors = bloom_filter.levels(keys).astype(int) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0
    assert (level_errors > 0).mean() < 0.025
    assert (bloom_filter.levels(absent_keys) > 0).mean() < 0.025


def test_shard_lookup_by_tag_matches_lookup_by_full_key():
    keys = np.random.default_rng(2).integers(0, 2**64, 5000, np.uint64)
    blocks = bloom.build_shard(
        bloom.get_key_tags(keys), np.arange(1, len(keys) + 1), bits_per_entry=10
    )
    bloom_filter = bloom.LogFrequencyFilter(blocks, np.array([0, len(blocks)]))
    assert bloom_filter.levels(keys).min() >= 1
    assert (
        bloom_filter.levels(keys).tolist()
        == bloom_filter.levels(bloom.get_key_tags(keys).astype(np.uint64)).tolist()
    )


def test_dequantise_returns_bin_midpoint():
    assert bloom.dequantise(bloom.quantise(np.array([0, 1, 2, 3, 4, 7]))).tolist() == [
        0,
        1,
        2.5,
        2.5,
        5.5,
        5.5,
    ]


@pytest.mark.parametrize("broadcast_tokens", [0, 100, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark, rows, broadcast_tokens
):
    counts = Counter(token for _, text in rows[::2] for token in reference_tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    docs_df = make_df(spark, DOCS_SCHEMA, rows).withColumn("copy", F.col("text"))

    scored_rows = collect_tuples(
        TokenCounts.of(make_df(spark, DOCS_SCHEMA, rows[::2])).score(
            docs_df, broadcast_tokens
        )
    )

    assert to_multiset([row[:2] for row in scored_rows]) == to_multiset(rows)
    for _, text, n_tokens, n_known, score in scored_rows:
        token_counts = [counts[token] for token in reference_tokens(text)]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert score == pytest.approx(
            sum(math.log10((count + 0.1) / total) for count in token_counts), rel=1e-10
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_overprovisioned_bloom_filter_matches_reference_scores(spark, rows, order):
    train_rows = [row for row in rows[::2] if len(row[1] or "") < 10_000]
    model = NgramModel.fit(
        make_df(spark, DOCS_SCHEMA, train_rows),
        order,
        100_000,
        prior_weight=5,
        ngrams_per_shard=500,
    )
    expected = reference_scores(
        [text for _, text in train_rows], [text for _, text in rows], order, 5
    )
    assert dict(
        collect_tuples(
            model.score(make_df(spark, DOCS_SCHEMA, rows)).select("text", "score")
        )
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "trained_on",
    [slice(None, None, 2), slice(4), slice(0)],
    ids=["half", "few", "none"],
)
def test_scores_match_with_and_without_broadcast(spark, rows, trained_on):
    train_rows = rows[trained_on]
    model = NgramModel.fit(
        make_df(spark, DOCS_SCHEMA, train_rows),
        ngrams_per_shard=1 if len(train_rows) < 5 else 500,
    )
    docs_df = make_df(spark, DOCS_SCHEMA, rows).withColumn("bundle", F.lit("mine"))
    assert to_multiset(model.score(docs_df, max_broadcast_bytes=-1)) == to_multiset(
        model.score(docs_df)
    )


def test_save_and_load_preserve_scores(spark, rows, tmp_path):
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    model = NgramModel.fit(docs_df, order=3, prior_weight=7.5)
    model.save(str(tmp_path / "model"))
    assert to_multiset(
        NgramModel.load(spark, str(tmp_path / "model")).score(docs_df)
    ) == to_multiset(model.score(docs_df))


def test_model_grows_with_corpus_and_is_sensitive_to_word_order(spark):
    rng = random.Random(2)
    phrases = [" ".join(rng.sample(PLAIN_WORDS, 5)) for _ in range(400)]
    docs_df = make_df(spark, DOCS_SCHEMA, list(enumerate(phrases * 4)))
    small_model, large_model = (
        NgramModel.fit(docs_df.filter(F.col("doc_id") < count)) for count in (50, 1600)
    )
    assert (
        large_model.table.groupBy().sum("size").first()[0]
        > 5 * small_model.table.groupBy().sum("size").first()[0]
    )
    fluent_text = " ".join(phrases[:20])
    eval_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, fluent_text), (2, " ".join(reversed(fluent_text.split())))],
    )
    scores = dict(collect_tuples(large_model.score(eval_df).select("doc_id", "score")))
    assert scores[1] > scores[2] + 10


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0
