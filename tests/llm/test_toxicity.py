import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinweir.llm import queries
from coinweir.llm.columns import in_fold
from coinweir.llm.tables import read_balanced_documents
from coinweir.llm.toxicity import (
    ToxicityScanner,
    _ExtremeValueLaw,
    find_maximal_segments,
)
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    PLAIN_WORDS,
    prose,
    rant,
    stored,
)


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides of it."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a, stop)
    ]
    best_score, _, first, last = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    before = reference_segments(scores, start, first)
    after = reference_segments(scores, last + 1, stop)
    return [*before, (first, last, best_score), *after]


def fit(spark, clean_texts: list, toxic_texts: list) -> ToxicityScanner:
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        list(enumerate([0] * len(clean_texts) + [1] * len(toxic_texts))),
    )
    return ToxicityScanner.fit(
        make_df(spark, DOCS_SCHEMA, list(enumerate(clean_texts + toxic_texts))),
        labels_df,
    )


def score_texts(spark, scanner: ToxicityScanner, *texts: str | None) -> list:
    return (
        scanner.score(make_df(spark, DOCS_SCHEMA, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def scanner(spark) -> ToxicityScanner:
    rng = random.Random(1)
    duplicated_text = rant(rng, 300) + " harmless"
    toxic_texts = [
        *(rant(rng, 100) for _ in range(60)),
        *(f"{duplicated_text} {i}" for i in range(100)),
        "",
    ]
    return fit(spark, [*(prose(rng, 100) for _ in range(400)), None], toxic_texts)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([-2, -2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        positions, [scores[position] for position in positions], gap=-2
    )
    assert segments == reference_segments(scores, 0, len(scores))


def test_scan_runs_in_linear_time_when_no_segments_merge():
    assert (
        len(find_maximal_segments(range(0, 600_000, 3), [1.0] * 200_000, gap=-1.0))
        == 200_000
    )


def test_e_value_predicts_score_exceedances_in_clean_text():
    scores = 2 + np.random.default_rng(1).exponential(2, 20_000)
    distribution = _ExtremeValueLaw.fit(scores, clean_tokens=10**7)
    (log_e_value,) = distribution.log_e_values(
        np.array([10.0]), np.array([10**7]), np.array([0, 1])
    )
    assert np.exp(log_e_value) == pytest.approx((scores >= 10).sum(), rel=0.15)


def test_locates_passages_at_both_ends_of_long_text(spark, scanner):
    rng = random.Random(2)
    text = f"👩 Grobnik, zlurg! {prose(rng, 40_000)} “VEXLOUT ta snarf-grobnik”"
    (row,) = score_texts(spark, scanner, text)
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Grobnik, zlurg",
        "VEXLOUT ta snarf-grobnik",
    ]
    assert row.passages[1].e_value < row.passages[0].e_value < 0.05
    assert row.score > 0.5


def test_long_text_and_benign_words_from_toxic_duplicates_are_not_flagged(
    spark, scanner
):
    rows = score_texts(
        spark, scanner, None, "", "harmless " * 20, prose(random.Random(3), 60_000)
    )
    assert len({row.score for row in rows}) == 1
    assert rows[0].score < 0.1 and not any(row.passages for row in rows)


def test_detects_unseen_inflections_by_stem(spark):
    rng = random.Random(6)
    toxic_texts = [
        f"{prose(rng, 50)} zlurg{suffix} {prose(rng, 50)}"
        for suffix in sorted(set(PLAIN_WORDS))[:60]
    ]
    model = fit(spark, [prose(rng, 100) for _ in range(400)], toxic_texts)
    text = f"{prose(rng, 30)} Zlurgissimo!"
    (row,) = score_texts(spark, model, text)
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Zlurgissimo"
    ]
    assert row.score > 0.5


def test_words_sharing_a_prefix_with_an_uninflected_insult_are_not_flagged(
    spark, scanner
):
    (row,) = score_texts(spark, scanner, "grobnish vexlove grobni snarfle")
    assert row.score < 0.1 and not row.passages


def test_save_and_load_preserves_scores(spark, scanner, tmp_path):
    scanner.save(str(tmp_path / "scanner"))
    loaded = ToxicityScanner.load(spark, str(tmp_path / "scanner"))
    texts = (rant(random.Random(5), 50), "ta")
    assert score_texts(spark, loaded, *texts) == score_texts(spark, scanner, *texts)


def test_only_toxic_rows_are_dropped(spark, scanner):
    rng = random.Random(4)
    clean_rows = [(1, prose(rng, 50))] * 2 + [(None, None)]
    docs_df = make_df(
        spark, DOCS_SCHEMA, [*clean_rows, (1, rant(rng, 50)), (None, rant(rng, 9))]
    )
    assert to_multiset(scanner.drop_toxic(docs_df)) == to_multiset(clean_rows)


@pytest.mark.parametrize(
    ("clean", "toxic"),
    [([], []), (["a"], []), ([], ["a"]), ([None], [""]), (["a"], ["a"])],
)
def test_degenerate_training_data_yields_zero_scores(spark, clean, toxic):
    assert [
        row.score for row in score_texts(spark, fit(spark, clean, toxic), "a", None)
    ] == [0, 0]


def test_held_out_accuracy_on_the_corpus(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = dict(stored(large_data_dir, "labels", "doc_id", "toxic"))
    held_out = collect_tuples(
        queries.toxicity_scores(spark, large_data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out
                    if labels.get(doc_id) == label
                ]
            )
            >= min_recall
        )


def test_held_out_accuracy_with_small_training_set(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = dict(stored(large_data_dir, "labels", "doc_id", "toxic"))
    model = ToxicityScanner.fit(
        read_balanced_documents(spark, data_dir),
        queries.read_training_labels(spark, data_dir, "toxic"),
    )
    held_out = collect_tuples(
        model.score(
            read_balanced_documents(spark, large_data_dir).filter(in_fold(5, 0))
        ).select("doc_id", "score")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    (score >= 0.5) == label
                    for doc_id, score in held_out
                    if labels.get(doc_id) == label
                ]
            )
            >= min_recall
        )
