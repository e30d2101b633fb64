import random

import pytest

import corpus_pipeline
from coinweir import workspace
from coinweir.llm.tables import TABLE_SCHEMAS
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import (
    junk,
    make_labelled_corpus,
    make_edge_case_rows,
    prose,
    rant,
    with_conflicting_columns,
    write_corpus,
)
from tests.test_workspace import simulate_executor_loss

STAGES = dict(corpus_pipeline.STAGES)
FILTER_STAGES = list(STAGES)[:-1]


def make_synthetic_docs() -> list[tuple]:
    rng = random.Random(7)
    exact_dup = prose(rng, 200)
    near_dup = prose(rng, 6000)
    texts = [
        rant(rng, 200),
        junk(rng, 200),
        exact_dup,
        exact_dup,
        near_dup,
        f"{near_dup} Ta.",
        prose(rng, 200),
    ]
    return [(doc_id, text, "aa", "hot") for doc_id, text in enumerate(texts, 900)]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    documents, labels = make_labelled_corpus(400)
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents + make_synthetic_docs(),
        labels=labels,
    )


def test_each_filter_stage_removes_only_its_target_document(spark, corpus_dir):
    docs_df, removed_ids = (
        make_df(spark, TABLE_SCHEMAS["documents"], make_synthetic_docs()),
        [],
    )
    for name in FILTER_STAGES:
        filtered_df = workspace.stage(STAGES[name](spark, docs_df, corpus_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(docs_df)
        removed_ids.append(
            [row[0] for row in to_multiset(docs_df) - to_multiset(filtered_df)]
        )
        docs_df = filtered_df
    assert removed_ids == [[900], [901], [902], [905]]


def test_pipeline_packs_clean_documents_despite_executor_loss_after_each_stage(
    spark, corpus_dir, monkeypatch
):
    def stage_after_executor_loss(df, label):
        simulate_executor_loss(spark)
        return workspace.stage(df, label)

    monkeypatch.setattr(corpus_pipeline, "stage", stage_after_executor_loss)
    clean_ids = [
        doc_id
        for doc_id, quality, toxic in make_labelled_corpus(400)[1]
        if quality and not toxic
    ]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(
        collect_tuples(packed_df.filter("piece = 0").select("doc_id"))
    ) == list(zip([*clean_ids, 903, 904, 906]))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, corpus_dir, name):
    docs_df = make_df(
        spark, TABLE_SCHEMAS["documents"], make_edge_case_rows() + make_synthetic_docs()
    )
    baseline_df = STAGES[name](spark, docs_df, corpus_dir)
    conflicting_df = STAGES[name](spark, with_conflicting_columns(docs_df), corpus_dir)
    if name in FILTER_STAGES:
        assert to_multiset(baseline_df) and to_multiset(baseline_df) < to_multiset(
            docs_df
        )
        baseline_df = with_conflicting_columns(baseline_df)
    assert conflicting_df.columns == baseline_df.columns and to_multiset(
        conflicting_df
    ) == to_multiset(baseline_df)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
