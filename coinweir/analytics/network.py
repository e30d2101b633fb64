"""Graph analytics on ticker co-mentions in the news."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.analytics.entities import articles
from coinweir.operators.graph import co_occurrences, page_rank
from coinweir.operators.joins import skew_join
from coinweir.workspace import checkpoint

MIN_SHARED_ARTICLES = 2
RANK_ITERATIONS = 20
RANK_DAMPING = 0.85
_LARGE_ARRAY_THRESHOLD = 32


def _get_ticker_sets(news: DataFrame) -> DataFrame:
    tickers = F.sort_array(F.array_except("tickers", F.array(F.lit(None))))
    return articles(news, "tickers").select(
        tickers.alias("items"), F.lit(1).alias("weight")
    )


def _prune_rare_tickers(
    ticker_sets: DataFrame, frequent_tickers: DataFrame
) -> DataFrame:
    """Filter large sets down to ``frequent_tickers``. Small sets are cheaper to pair than to regroup."""
    is_large = F.array_size("items") > _LARGE_ARRAY_THRESHOLD
    large_sets = ticker_sets.filter(is_large).withColumn(
        "list", F.sha2(F.to_json("items"), 256)
    )
    exploded = large_sets.select("list", "weight", F.explode("items").alias("ticker"))
    pruned_sets = (
        skew_join(exploded, frequent_tickers.select("ticker"), ["ticker"])
        .groupBy("list", "weight")
        .agg(F.sort_array(F.collect_list("ticker")).alias("items"))
    )
    return ticker_sets.filter(~is_large).unionByName(pruned_sets.drop("list"))


def compute_co_mentions(
    news: DataFrame, min_shared: int = MIN_SHARED_ARTICLES
) -> DataFrame:
    """Compute Jaccard similarity and lift for pairs of tickers mentioned in the same articles.

    Articles with identical ticker sets are pre-aggregated. A ticker with fewer than ``min_shared``
    articles can't appear in the output, so it is pruned from large sets before pairs are generated.
    """
    ticker_sets = checkpoint(
        _get_ticker_sets(news).groupBy("items").agg(F.sum("weight").alias("weight"))
    )
    num_articles_with_tickers = (
        ticker_sets.filter("array_size(items) > 0").agg(F.sum("weight")).scalar()
    )
    exploded = ticker_sets.select(F.explode("items").alias("ticker"), "weight")
    ticker_counts = exploded.groupBy("ticker").agg(F.sum("weight").alias("articles"))
    candidates = _prune_rare_tickers(
        ticker_sets, ticker_counts.filter(F.col("articles") >= min_shared)
    )
    pairs = (
        co_occurrences(candidates)
        .filter(F.col("weight") >= min_shared)
        .toDF("ticker_a", "ticker_b", "pair_count")
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            ticker_counts.toDF(f"ticker_{side}", f"count_{side}"),
            [f"ticker_{side}"],
        )
    pair_count, count_a, count_b = (
        F.col(name).cast("double") for name in ("pair_count", "count_a", "count_b")
    )
    return pairs.withColumns(
        {
            "jaccard": pair_count / (count_a + count_b - pair_count),
            "lift": pair_count * num_articles_with_tickers / (count_a * count_b),
        }
    )


def compute_ticker_pagerank(
    news: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank for co-mentioned tickers, weighting edges by shared article count. Scores sum to 1."""
    return page_rank(
        _get_ticker_sets(news), iterations, RANK_DAMPING
    ).withColumnRenamed("node", "ticker")
