import random

import numpy as np
import pyarrow as pa
import pytest

from coinweir.llm import queries
from coinweir.llm.learning import sample_labelled_docs, sigmoid
from coinweir.llm.quality import QualityRanker, fit_bradley_terry, extract_text_features
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    junk,
    make_edge_case_rows,
    prose,
    stored,
)


@pytest.fixture(scope="module")
def ranker(spark) -> QualityRanker:
    rng = random.Random(1)
    texts = [
        (prose if doc_id % 4 else junk)(rng, rng.randint(20, 400))
        for doc_id in range(400)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    return QualityRanker.fit(
        make_df(spark, DOCS_SCHEMA, list(enumerate(texts))),
        labels_df,
        max_examples=300,
        pairs=5000,
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 3)) * [1, 10, 1]
    true_weights = np.array([1.5, -0.1, 0])
    left, right = rng.integers(0, 500, (2, 40_000))
    left_wins = rng.random(40_000) < sigmoid(
        (features[left] - features[right]) @ true_weights
    )
    fitted_weights = fit_bradley_terry(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted_weights == pytest.approx(true_weights, rel=0.05, abs=0.02)


def test_text_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows()]
    batch_features = extract_text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )


def test_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, None), (2, "b"), (2, "a"), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (2, 1), (2, 1), (2, None), (3, 0), (3, 1), (4, 7), (None, 1), (9, 1)],
    )
    assert sorted(collect_tuples(sample_labelled_docs(docs_df, labels_df, 10))) == [
        (1, 0, ""),
        (2, 1, "a"),
    ]
    large_df = spark.range(2000).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 2 AS label"
    )
    sample = to_multiset(sample_labelled_docs(large_df, large_df, 50))
    assert sample.total() == 50
    assert sample == to_multiset(
        sample_labelled_docs(large_df.repartition(3), large_df.repartition(5), 50)
    )


@pytest.mark.parametrize("poor", [0, 10, 40])
def test_threshold_adapts_to_fraction_of_low_quality_texts(spark, ranker, poor):
    rng = random.Random(2)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (doc_id, (junk if doc_id < poor else prose)(rng, 150))
            for doc_id in range(50)
        ],
    )
    expected_ids = set(zip(range(poor, 50)))
    assert (
        set(
            collect_tuples(
                ranker.score(docs_df).filter("score >= 0.3").select("doc_id")
            )
        )
        == expected_ids
    )
    assert (
        set(collect_tuples(ranker.drop_poor(docs_df).select("doc_id"))) == expected_ids
    )


def test_threshold_matches_requested_quantile_without_splitting_ties(spark, ranker):
    strengths_df = spark.range(1000).selectExpr("id / 10 AS strength")
    for fraction in (0, 0.25, 1):
        assert (
            strengths_df.filter(
                strengths_df.strength < ranker.cut(strengths_df, fraction)
            ).count()
            == 1000 * fraction
        )
    tied_df = make_df(spark, "strength double", [(1.0,), *[(2.0,)] * 8, (3.0,)])
    assert 1 < ranker.cut(tied_df, 0.3) < 2 < ranker.cut(tied_df, 0.7) < 3


def test_ranker_learns_from_conflicting_preferences_and_can_be_reloaded(
    spark, tmp_path
):
    rng = random.Random(5)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, (junk if doc_id < 20 else prose)(rng, 100)) for doc_id in range(80)],
    )
    correct_pairs = [(rng.randrange(20, 60), rng.randrange(15)) for _ in range(60)]
    noisy_pairs = [
        *correct_pairs * 4,
        *(pair[::-1] for pair in correct_pairs),
        (None, 1),
        (1, 999),
    ]
    preferences_df = make_df(spark, "preferred_id bigint, other_id bigint", noisy_pairs)
    QualityRanker.from_preferences(docs_df, preferences_df).save(
        str(tmp_path / "ranker")
    )
    filtered_df = QualityRanker.load(spark, str(tmp_path / "ranker")).drop_poor(
        docs_df, reject_share=0.25
    )
    assert sorted(collect_tuples(filtered_df.select("doc_id"))) == list(
        zip(range(20, 80))
    )
    assert (
        QualityRanker.from_preferences(docs_df, preferences_df.limit(0))
        == QualityRanker()
    )


def test_spam_at_end_of_long_text_lowers_strength(spark, ranker):
    clean_text = prose(random.Random(3), 50_000)
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, clean_text), (2, clean_text + " BUY!! $$$" * 50_000), (3, None), (4, "")],
    )
    strengths = dict(collect_tuples(docs_df.select("doc_id", ranker.strength())))
    assert strengths[2] < strengths[1] - 1
    assert strengths[3] == strengths[4]


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0)], [(1, 1)], [(1, 0), (2, 1)]],
    ids=["none", "poor", "good", "alike"],
)
def test_keeps_all_documents_when_training_data_is_uninformative(spark, labels):
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, "same"), (2, "same"), (3, None)])
    ranker = QualityRanker.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels), pairs=10)
    assert to_multiset(ranker.drop_poor(docs_df)) == to_multiset(docs_df)


def test_held_out_accuracy_on_corpus(spark, data_dir):
    true_labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    held_out = collect_tuples(
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out
                    if true_labels.get(doc_id) == label
                ]
            )
            >= 0.9
        )
