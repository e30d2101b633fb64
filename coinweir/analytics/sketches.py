"""Approximate aggregations using compact, mergeable sketches where exact results would be expensive."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinweir.analytics.entities import explode_ticker_mentions
from coinweir.folders import read_folder
from coinweir.functions.numbers import finite
from coinweir.functions.times import parse_time, utc_month
from coinweir.operators.evaluation import with_non_null_column

# 2**14 registers give a standard error of 0.8% and use at most 16 KiB.
_HLL_PRECISION = 14
_REACH_SCHEMA = "ticker string, month date, urls binary, sources binary"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Per-task sketches are first merged into this many groups to bound the input size of the final merge.
_MERGE_GROUPS = 256


def _parse_publish_times(news_df: DataFrame) -> DataFrame:
    return with_non_null_column(
        news_df, "time_published", parse_time(F.col("time_published"))
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def append_reach_sketches(news_df: DataFrame, folder: str) -> None:
    """Append HyperLogLog sketches of URLs and publishers per ticker and month to ``folder``.

    Merging sketches is idempotent, so loads may overlap or be retried.
    """
    parsed_df = _parse_publish_times(
        news_df.selectExpr(
            "url", "source", "time_published", "ticker_sentiment.ticker AS tickers"
        )
    )
    sketches_df = (
        explode_ticker_mentions(parsed_df)
        .groupBy("ticker", utc_month(F.col("time_published")).alias("month"))
        .agg(
            _build_hll_sketch("url").alias("urls"),
            _build_hll_sketch("source").alias("sources"),
        )
    )
    sketches_df.write.mode("append").parquet(folder)


def estimate_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ticker's monthly distinct articles and publishers, and articles to date, from stored sketches."""
    cumulative_window = Window.partitionBy("ticker").orderBy("month")
    return (
        read_folder(spark, folder, _REACH_SCHEMA)
        .groupBy("ticker", "month")
        .agg(
            F.hll_union_agg("urls").alias("urls"),
            F.hll_union_agg("sources").alias("sources"),
        )
        .select(
            "ticker",
            "month",
            F.hll_sketch_estimate("urls").alias("articles"),
            F.hll_sketch_estimate("sources").alias("sources"),
            F.hll_sketch_estimate(
                F.hll_union_agg("urls").over(cumulative_window)
            ).alias("articles_to_date"),
        )
    )


def estimate_source_quantiles(news_df: DataFrame) -> DataFrame:
    """Estimate quantiles of sentiment score and publish-to-fetch delay (in seconds) per publisher."""
    scored_df = _parse_publish_times(
        news_df.filter(
            F.isnotnull("source") & finite(F.col("overall_sentiment_score")).isNotNull()
        )
    )
    delay_seconds = (
        F.unix_micros("fetched_at") - F.unix_micros("time_published")
    ) / 1e6
    return (
        scored_df.groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(
                "overall_sentiment_score", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("scores"),
            F.percentile_approx(delay_seconds, [0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "source",
            "row_count",
            "scores[0] AS score_p05",
            "scores[1] AS score_p50",
            "scores[2] AS score_p95",
            "delays[0] AS delay_p50",
            "delays[1] AS delay_p95",
        )
    )


def find_frequent_tickers(
    news_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find tickers with at least ``min_share`` of all mentions, counted to within ``tolerance`` times the total.

    Each task keeps a fixed-size frequent-items sketch, so the long tail is never shuffled. The sketch is
    sized so its error bound (3.5 * total mentions / items tracked) is within half the tolerance: no ticker
    at or above ``min_share`` is missed, and none below ``min_share - tolerance`` is reported.
    """
    max_items_tracked = math.ceil(7 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    sketches_df = (
        news_df.select(F.explode("ticker_sentiment.ticker").alias("ticker"))
        .filter("ticker IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(ticker, {max_items_tracked})").alias(
                "summary"
            ),
            F.count("*").alias("entries"),
        )
    )
    # Spark can't combine zero sketches. Group by a constant so that empty partitions have no group to combine.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias(
                "summary"
            ),
            F.sum("entries").alias("total_mentions"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(summary, {top_k})) AS (ticker, mention_estimate)",
            "total_mentions",
        )
        .filter(
            F.col("mention_estimate")
            >= (min_share - tolerance / 2) * F.col("total_mentions")
        )
    )
