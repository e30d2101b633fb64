"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from coinweir.catalog import get_all_queries
from coinweir.operators.joins import lookup_join, salted_join, collect_salts, skew_join
from coinweir.sources.landing import select_feed_folder, read_landing
from tests.builders import land

QUERIES = get_all_queries()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "news_long_table",
        "index_constituents_daily",
        "mart_coin_metadata",
        "previous_day_slice",
    ],
)
def test_flattening_uses_one_scan_without_shuffle_or_python_udf(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert not re.search("Exchange|Python", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "skip_empty_payloads",
        "feed_gaps",
        "index_constituents_history",
        "json_document_scan",
    ],
)
def test_filters_do_not_duplicate_json_parsing(plan, name):
    assert plan(name).count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("previous_day_slice", "GreaterThanOrEqual(time_published,20250605)"),
        ("coin_universe_filter", "LessThanOrEqual(id,999)"),
        ("record_array_to_rows", "EqualTo(feed,categories)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("ticker_daily_sentiment", "summary|title|topics|label"),
        ("coin_monthly_weights", "name|symbol|url"),
        ("index_daily_bars", "constituents"),
        ("ticker_watchlist_filter", "summary|relevance_score"),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(plan, name, unread):
    assert not re.search(unread, plan(name).split("ReadSchema:")[1])


def test_path_filter_reads_only_matching_landing_file(spark, tmp_path):
    for name in "abc":
        land(tmp_path, f"news/daily/{name}.json", name)
    filtered_df = (
        read_landing(spark, str(tmp_path))
        .filter(F.col("path").endswith("b.json"))
        .select("body")
    )
    (tmp_path / "news/daily/a.json").unlink()
    assert [row.body for row in filtered_df.collect()] == ["b"]


def make_multi_split_files(spark, news_predicate: str):
    """Build a synthetic file listing with four splits per core and 400 files per split."""
    num_splits = 4 * spark.sparkContext.defaultParallelism
    return spark.range(0, 400 * num_splits, 1, num_splits).selectExpr(
        "concat(id, '.json') AS path",
        f"if({news_predicate}, 'news', 'index') AS feed",
        "'daily' AS folder",
    )


def test_feed_skewed_into_one_split_is_repartitioned_across_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    news_df = select_feed_folder(
        make_multi_split_files(spark, "id < 400"), "news", "daily"
    )
    partitions = news_df.select("path").rdd.glom().collect()
    assert sorted(row.path for partition in partitions for row in partition) == sorted(
        f"{i}.json" for i in range(400)
    )
    assert max(map(len, partitions)) <= 400 / num_cores + 30


@pytest.mark.parametrize("is_news", ["id % 2 = 0", "id < 0"])
def test_feed_without_skewed_split_is_not_shuffled(spark, is_news):
    assert "Exchange" not in get_physical_plan(
        select_feed_folder(make_multi_split_files(spark, is_news), "news", "daily")
    )


def test_skewed_join_key_is_split_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 60_000, 1, 6).selectExpr("id", "if(id % 10 > 0, 0, id) AS key")
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_skewed_key_without_dropping_rows(spark, as_if_large):
    df = spark.range(40_000).selectExpr(
        "id", "CASE WHEN id % 10 > 1 THEN -1 WHEN id % 10 = 1 THEN id END AS key"
    )
    joined_df = salted_join(
        df,
        df.groupBy("key").agg(F.count("*").alias("n"), collect_salts("id")),
        ["key"],
        "id",
        "left",
    )
    assert dict(joined_df.groupBy("n").count().collect()) == {
        32_000: 32_000,
        1: 4000,
        None: 4000,
    }
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 12_000
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.coinweir.broadcastLimitBytes", "10000")
    for text_length, is_broadcast in ((1, True), (5000, False)):
        lookup_df = spark.range(10).withColumn("text", F.lit("x" * text_length))
        assert (
            "Broadcast"
            in get_physical_plan(lookup_join(spark.range(100), lookup_df, ["id"]))
        ) == is_broadcast
