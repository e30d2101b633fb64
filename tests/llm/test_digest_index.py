import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from coinweir.llm.digest_index import DigestIndex
from tests.builders import make_df
from tests.compare import to_multiset, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA


def verdicts(spark, index_dir, batch_id: str, rows: list, buckets: int | None = None):
    return to_multiset(
        DigestIndex(spark, str(index_dir), buckets)
        .add(make_df(spark, DOCS_SCHEMA, rows), batch_id)
        .drop("text_sha256")
    )


def test_dedup_ignores_only_ascii_case_and_keeps_largest_id(spark, tmp_path):
    rows = [
        (1, "Café"),
        (2, "cAFé"),
        (3, "CAFÉ"),
        (4, "café "),
        (5, None),
        (6, ""),
        (7, "k"),
        (8, "\u212a"),
        (9, "K"),
    ]
    assert verdicts(spark, tmp_path, "first", rows) == to_multiset(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 9, 2, False),
            (8, 8, 1, True),
            (9, 9, 2, True),
        ]
    )
    assert (sha256("cafÉ".encode()).hexdigest(), 3, "first") in collect_tuples(
        DigestIndex(spark, str(tmp_path)).entries()
    )


def test_deduplicates_against_earlier_batches_and_retries_are_idempotent(
    spark, tmp_path
):
    index_dir = tmp_path / "it's an index"
    first_batch = [(1, "a"), (2, "b")]
    second_batch = [(1, "a"), (7, "A"), (8, "c"), (9, "c")]
    for _ in range(2):
        assert verdicts(
            spark, index_dir, "first", first_batch, buckets=3
        ) == to_multiset([(1, 1, 1, True), (2, 2, 1, True)])
        assert verdicts(spark, index_dir, "second", second_batch) == to_multiset(
            [(1, 1, 2, False), (7, 1, 2, False), (8, 9, 2, False), (9, 9, 2, True)]
        )
    assert not verdicts(spark, index_dir, "third", [])
    assert DigestIndex(spark, str(index_dir)).entries().count() == 3
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]
    with pytest.raises(ValueError, match="has 3 buckets"):
        DigestIndex(spark, str(index_dir), buckets=4)


def test_rejects_path_with_glob_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        DigestIndex(spark, str(tmp_path / "an [index]"))


@pytest.mark.parametrize("buckets", [5, 8, 13])
def test_each_batch_writes_one_sorted_file_per_bucket_and_join_does_not_shuffle_index(
    spark, tmp_path, buckets
):
    index = DigestIndex(spark, str(tmp_path), buckets)
    for batch in range(2):
        docs_df = spark.range(batch * 300, batch * 300 + 500, 1, 4).selectExpr(
            "id AS doc_id", "string(id) AS text"
        )
        index.add(docs_df, str(batch))
    digests_per_file = [
        pq.read_table(path)["text_sha256"].to_pylist()
        for path in tmp_path.glob("*/*.parquet")
    ]
    assert (len(digests_per_file), sum(map(len, digests_per_file))) == (
        2 * buckets,
        800,
    )
    assert all(digests == sorted(digests) for digests in digests_per_file)

    unseen_df = index.unseen(
        spark.range(790, 810).selectExpr("sha2(string(id), 256) AS text_sha256")
    )
    assert len(unseen_df.collect()) == 10
    plan = (
        unseen_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("limit", ["-1", "1000000"], ids=["shuffled", "broadcast"])
def test_keeps_one_row_per_text_with_duplicate_or_null_ids(
    spark, tmp_path, setting, limit
):
    setting("spark.coinweir.broadcastLimitBytes", limit)
    rows = [
        (1, "a"),
        (1, "a"),
        (0, "a"),
        (2, "b"),
        (2, "B"),
        (2, "c"),
        (3, "c"),
        (None, "c"),
        (None, "d"),
    ]
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [*rows, *[(None, None)] * 2, *((doc_id, "hot") for doc_id in range(10, 500))],
    )
    deduplicated_df = DigestIndex(spark, str(tmp_path)).drop_copies(docs_df, "first")
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == to_multiset(
        [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, None), (499, "hot")]
    )
