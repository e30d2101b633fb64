import pytest

from coinweir.plans import sql
from coinweir.plans.upkeep import compact_index
from coinweir.plans.upserts import ArticleStore, CoinDimension
from coinweir.sinks.keyed_table import KeyedTable
from coinweir.sources.tables import read_table
from tests.compare import assert_results_equal, to_multiset, run_sql


def test_article_merge_handles_out_of_order_overlapping_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    news_df = read_table(spark, awkward_dir, "news_articles")
    store = ArticleStore(spark, str(tmp_path))
    for batch_filter in (
        "fetched_at > '2025-05-01'",
        "item_no > 2",
        "item_no > 2",
        "fetched_at < '2025-06-01'",
    ):
        store.merge(news_df.filter(batch_filter))
    assert_results_equal(store.read(), run_sql(sql.NEWS_ARTICLE_UPSERT, awkward_dir))
    null_url_df = (
        news_df.filter("url IS NULL").select("fetch_id", "item_no", "title").distinct()
    )
    assert to_multiset(
        store.without_url.read().select(*null_url_df.columns)
    ) == to_multiset(null_url_df)


def test_failed_merge_leaves_table_unchanged_and_loses_no_records(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_commit(*args):
        raise InterruptedError

    news_df = read_table(spark, awkward_dir, "news_articles")
    store = ArticleStore(spark, str(tmp_path))
    store.merge(news_df.filter("item_no = 1"))
    rows_before = to_multiset(store.read())
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "commit", fail_commit)
        store.merge(news_df.filter("item_no = 2"))
    assert to_multiset(store.read()) == rows_before

    store.merge(news_df.filter("item_no > 2"))
    store.merge(news_df.filter("item_no = 2"))
    assert_results_equal(store.read(), run_sql(sql.NEWS_ARTICLE_UPSERT, awkward_dir))


def test_replayed_and_stale_batches_leave_coins_unchanged(spark, awkward_dir, tmp_path):
    coins_df = read_table(spark, awkward_dir, "coin_records")
    dimension = CoinDimension(spark, str(tmp_path))
    dimension.merge(coins_df)
    rows_before = to_multiset(dimension.read().drop("action"))
    for batch_df in (coins_df, coins_df.filter("fetched_at < '2025-01-01'")):
        dimension.merge(batch_df)
        assert to_multiset(dimension.read().drop("action")) == rows_before
        assert {row.action for row in dimension.read().collect()} <= {
            "unchanged",
            "kept",
        }
    assert (
        dimension.without_id.read().count()
        == coins_df.filter("id IS NULL")
        .select("fetch_id", "item_no")
        .distinct()
        .count()
    )


def test_compaction_accounts_for_every_row(spark, awkward_dir, warehouse):
    index_df = read_table(spark, awkward_dir, "index_lake")
    first_run = to_multiset(compact_index(index_df, warehouse))
    compacted_df = compact_index(index_df.repartition(3), warehouse)
    assert to_multiset(compacted_df) == first_run
    assert (
        compacted_df.groupBy().sum("copies").first()[0]
        + warehouse.read("index_set_aside", index_df.schema).count()
        == index_df.count()
    )
