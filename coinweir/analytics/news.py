"""News volume and sentiment by ticker, topic and publisher.

The data is skewed: one ticker appears in about half of all articles. Mentions are therefore
pre-aggregated by day, hour or timestamp before any window or join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweir.analytics.entities import get_dated_articles, explode_ticker_mentions
from coinweir.functions.labels import WEAK_SENTIMENT_THRESHOLD
from coinweir.functions.numbers import finite
from coinweir.functions.times import utc_week
from coinweir.operators.evaluation import with_non_null_column
from coinweir.operators.joins import salted_join, collect_salts
from coinweir.operators.series import trailing_totals
from coinweir.workspace import checkpoint

# A spike requires at least SPIKE_MENTIONS mentions and SPIKE_FACTOR times the baseline daily mean.
SPIKE_MENTIONS = 5
SPIKE_FACTOR = 3
BASELINE_DAYS = 28


def compute_daily_sentiment(news: DataFrame) -> DataFrame:
    """Compute mean and relevance-weighted scores and total, bullish and bearish mentions per ticker and day."""
    score = F.col("score")
    weight = F.when(score.isNotNull() & (F.col("relevance") > 0), F.col("relevance"))
    return (
        explode_ticker_mentions(
            get_dated_articles(news, "tickers", "scores", "relevances")
        )
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("mention_count"),
            F.avg(score).alias("avg_score"),
            (F.sum(score * weight) / F.sum(weight)).alias("weighted_score"),
            F.count_if(score >= WEAK_SENTIMENT_THRESHOLD).alias("bullish_count"),
            F.count_if(score <= -WEAK_SENTIMENT_THRESHOLD).alias("bearish_count"),
        )
    )


def compute_rolling_sentiment(news: DataFrame, hours: int = 24) -> DataFrame:
    """Return each mention with its ticker's mention count and mean score over the preceding ``hours``.

    The window excludes mentions with the same timestamp, so each score can be compared with
    strictly earlier data.
    """
    exploded = explode_ticker_mentions(get_dated_articles(news, "tickers", "scores"))
    mentions = checkpoint(exploded.select("ticker", "url", "time_published", "score"))
    timestamp_totals = mentions.groupBy("ticker", "time_published").agg(
        F.count("*").alias("prior_count"),
        F.count("score").alias("scored"),
        F.sum("score").alias("score_sum"),
        collect_salts("url"),
    )
    prior_totals = trailing_totals(
        timestamp_totals,
        ["ticker"],
        "time_published",
        ["prior_count", "scored", "score_sum"],
        hours,
    )
    return salted_join(
        mentions, prior_totals, ["ticker", "time_published"], "url"
    ).select(
        *mentions.columns,
        "prior_count",
        F.round(F.try_divide("score_sum", "scored"), 12).alias("prior_avg_score")
    )


def aggregate_weekly_topics(news: DataFrame) -> DataFrame:
    """Compute the article count, share of weekly articles, mean sentiment and rank per week and topic."""
    # Add a null topic to every article to get the weekly total in the same pass.
    topics = F.array_union(F.coalesce("topic_names", F.array()), F.array(F.lit(None)))
    week_window = Window.partitionBy("week_start")
    return (
        get_dated_articles(news, "topic_names", "overall_sentiment_score")
        .withColumn("topic", F.explode(topics))
        .groupBy(utc_week(F.col("time_published")).alias("week_start"), "topic")
        .agg(
            F.count("*").alias("article_count"),
            F.avg(finite(F.col("overall_sentiment_score"))).alias("avg_sentiment"),
        )
        .withColumn(
            "share", F.col("article_count") / F.max("article_count").over(week_window)
        )
        .filter("topic IS NOT NULL")
        .withColumn(
            "week_rank", F.rank().over(week_window.orderBy(F.desc("article_count")))
        )
        .select(
            "week_start",
            "topic",
            "article_count",
            "share",
            "avg_sentiment",
            "week_rank",
        )
    )


def compute_source_bias(news: DataFrame) -> DataFrame:
    """Compute how far each publisher's scores exceed the peer mean for the same ticker and day.

    The peer mean comes from the daily totals minus the publisher's own, which avoids a self-join on mentions.
    """
    articles_with_source = get_dated_articles(
        news, "source", "tickers", "scores"
    ).filter("source IS NOT NULL")
    source_totals = checkpoint(
        with_non_null_column(
            explode_ticker_mentions(articles_with_source), "score", F.col("score")
        )
        .groupBy("ticker", "day", "source")
        .agg(F.count("*").alias("own_count"), F.sum("score").alias("own_sum"))
    )
    daily_totals = source_totals.groupBy("ticker", "day").agg(
        F.sum("own_count").alias("all_count"),
        F.sum("own_sum").alias("all_sum"),
        collect_salts("source"),
    )
    own_count = F.col("own_count")
    own_sum = F.col("own_sum")
    peer_mean = F.try_divide(F.col("all_sum") - own_sum, F.col("all_count") - own_count)
    compared_count = F.sum(F.when(peer_mean.isNotNull(), own_count).otherwise(0))
    return (
        salted_join(source_totals, daily_totals, ["ticker", "day"], "source")
        .groupBy("source")
        .agg(
            F.sum(own_count).alias("mention_count"),
            (F.sum(own_sum) / F.sum(own_count)).alias("avg_score"),
            compared_count.alias("compared_count"),
            F.round(
                F.try_divide(F.sum(own_sum - own_count * peer_mean), compared_count), 12
            ).alias("bias"),
        )
    )


def detect_mention_spikes(news: DataFrame) -> DataFrame:
    """Detect days when a ticker's mention count spikes above its trailing four-week baseline.

    ``source_count`` distinguishes broad coverage from high volume at a single publisher.
    """
    baseline_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    extrapolated_count = BASELINE_DAYS * F.col("mention_count")
    return (
        explode_ticker_mentions(get_dated_articles(news, "source", "tickers"))
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("source").alias("source_count"),
        )
        .withColumn(
            "baseline_count",
            F.coalesce(F.sum("mention_count").over(baseline_window), F.lit(0)),
        )
        .filter(
            (F.col("mention_count") >= SPIKE_MENTIONS)
            & (extrapolated_count >= SPIKE_FACTOR * F.col("baseline_count"))
        )
        .withColumn("ratio", F.try_divide(extrapolated_count, "baseline_count"))
        .select(
            "ticker", "day", "mention_count", "baseline_count", "ratio", "source_count"
        )
    )
