"""Cross-feed analytics combining the index, fear-and-greed readings, fund flows and news."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.analytics import entities, etf, index
from coinweir.functions.numbers import finite
from coinweir.functions.times import DAY_MILLIS
from coinweir.operators.joins import skew_join
from coinweir.operators.series import nearest_before, scan_series

MAX_LAG_DAYS = 3
MIN_PAIRS = 5

# Means of equal scores can differ by floating-point error; treat a spread this small as zero variance.
_FLOAT_TOLERANCE = 1e-14


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_daily_overview(
    snapshots: DataFrame, raw_readings: DataFrame, totals: DataFrame, news: DataFrame
) -> DataFrame:
    """Build one row per day with data in any feed. Values are not forward-filled, so outages stay visible."""
    coverage = (
        entities.get_dated_articles(news, "overall_sentiment_score")
        .groupBy("day")
        .agg(
            F.count("*").alias("article_count"),
            F.avg(finite(F.col("overall_sentiment_score"))).alias("news_sentiment"),
        )
    )
    daily_metrics = _union_by_name(
        [
            entities.get_daily_closes(snapshots).toDF("day", "index_close"),
            entities.get_daily_fear_greed(raw_readings).toDF("day", "fear_greed"),
            etf.get_latest_inflows(totals).toDF("day", "etf_net_inflow"),
            coverage,
        ]
    )
    return (
        daily_metrics.groupBy("day")
        .agg(*(F.max(name).alias(name) for name in daily_metrics.columns[1:]))
        .fillna({"article_count": 0})
    )


def enrich_news_with_market_context(
    news: DataFrame, raw_readings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Enrich articles with the as-of fear-and-greed value and index level, and the last level in the next 24 hours.

    Values more than a day old are returned as null. Articles, readings and levels are unioned into one
    timeline, along with a copy of the levels shifted one day earlier. All three lookups then use a single
    look-back scan with no join, and articles with the same timestamp can be spread across tasks.
    """
    point = F.struct(F.unix_millis("time").alias("at"), "value").alias("point")
    readings = (
        entities.readings(raw_readings)
        .select(point)
        .selectExpr("point.at", "0 AS turn", "point AS mood")
    )
    stack_expr = (
        f"stack(2, point.at, 1, point, NULL, point.at - {DAY_MILLIS}, 2, NULL, point)"
    )
    levels = (
        entities.levels(snapshots)
        .select(point)
        .selectExpr(f"{stack_expr} AS (at, turn, level, next_level)")
    )
    # Articles sort last on timestamp ties, so lookups include values from the exact publication time.
    articles = entities.get_dated_articles(news).selectExpr(
        "unix_millis(time_published) AS at", "3 AS turn", "url"
    )
    lookups = {
        name: nearest_before(F.col(name)) for name in ("mood", "level", "next_level")
    }
    timeline = scan_series(
        _union_by_name([readings, levels, articles]),
        [],
        ["at", "turn", "url"],
        **lookups,
    )
    return timeline.filter("url IS NOT NULL").selectExpr(
        "url",
        "timestamp_millis(at) AS time_published",
        f"if(mood.at >= at - {DAY_MILLIS}, mood.value, NULL) AS fear_greed",
        f"if(level.at >= at - {DAY_MILLIS}, level.value, NULL) AS index_value",
        "if(next_level.at > at, next_level.value, NULL) AS index_value_next",
    )


def _has_variance(column: str) -> Column:
    return F.max(column) - F.min(column) > _FLOAT_TOLERANCE * F.greatest(
        F.max(F.abs(column)), F.lit(1.0)
    )


def compute_sentiment_correlation(news: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Correlate each ticker's daily sentiment with the index return ``lag_days`` later.

    Correlation at a positive lag means the news leads the market; at a negative lag, the news
    follows the market.
    """
    sentiment = (
        entities.explode_ticker_mentions(
            entities.get_dated_articles(news, "tickers", "scores")
        )
        .groupBy("ticker", "day")
        .agg(F.avg("score").alias("sentiment"))
        .dropna()
    )
    returns = (
        index.compute_daily_returns(snapshots)
        .dropna()
        .withColumn(
            "lag_days", F.explode(F.sequence(F.lit(-MAX_LAG_DAYS), F.lit(MAX_LAG_DAYS)))
        )
        .select(F.date_sub("day", "lag_days").alias("day"), "lag_days", "daily_return")
    )
    pearson = F.try_divide(
        F.covar_pop("sentiment", "daily_return"),
        F.stddev_pop("sentiment") * F.stddev_pop("daily_return"),
    )
    return (
        skew_join(sentiment, returns, ["day"])
        .groupBy("ticker", "lag_days")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                _has_variance("sentiment") & _has_variance("daily_return"), pearson
            ).alias("correlation"),
        )
        .filter(F.col("pair_count") >= MIN_PAIRS)
    )
