"""Canonical entities for analytics: articles, mentions, fear-and-greed readings, index levels and coins.

The raw tables hold every ingested record, including duplicates, revisions and invalid values. These
functions centralise validation and deduplication. Each prunes its input to the required columns
first, so long text and unused nested fields are neither read nor shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.functions.numbers import finite, parse_number
from coinweir.functions.text import nullify_duplicates
from coinweir.functions.times import parse_time, utc_day
from coinweir.operators.evaluation import with_non_null_column
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.normalize import merge_epoch_column
from coinweir.schemas import RECEIPT_ORDER

# Expose nested article fields as parallel arrays, which Parquet can read independently.
_ARTICLE_ARRAY_FIELDS = {
    "tickers": "ticker_sentiment.ticker",
    "scores": "ticker_sentiment.ticker_sentiment_score",
    "relevances": "ticker_sentiment.relevance_score",
    "topic_names": "topics.topic",
}


def articles(news: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each URL.

    In addition to the table's own columns, ``columns`` may include the arrays ``tickers``,
    ``scores``, ``relevances`` and ``topic_names``.
    """
    select_exprs = (
        f"{_ARTICLE_ARRAY_FIELDS.get(name, name)} AS {name}" for name in columns
    )
    projected = news.selectExpr("url", *RECEIPT_ORDER, *select_exprs)
    # Grouping sorts on the key prefix, which all URLs share. A leading hash avoids most full comparisons.
    with_hash = projected.filter("url IS NOT NULL").withColumn(
        "url_hash", F.xxhash64("url")
    )
    return get_latest_per_key(with_hash, ["url_hash", "url"], columns).drop("url_hash")


def get_dated_articles(news: DataFrame, *columns: str) -> DataFrame:
    """Return :func:`articles` with a parsed ``time_published`` and its UTC ``day``, dropping unparseable rows."""
    latest_articles = articles(news, "time_published", *columns)
    with_time = with_non_null_column(
        latest_articles, "time_published", parse_time(F.col("time_published"))
    )
    return with_time.withColumn("day", utc_day(F.col("time_published")))


def explode_ticker_mentions(articles_df: DataFrame) -> DataFrame:
    """Explode articles into one row per article and distinct ``ticker``.

    If the input has ``scores`` or ``relevances``, the numeric ``score`` and ``relevance`` columns
    are parsed from the ticker's first occurrence.
    """
    mentions = (
        articles_df.withColumn("tickers", nullify_duplicates(F.col("tickers")))
        .select("*", F.posexplode_outer("tickers").alias("place", "ticker"))
        .filter("ticker IS NOT NULL")
    )
    numeric_columns = {
        name: parse_number(F.get(f"{name}s", F.col("place")))
        for name in ("score", "relevance")
        if f"{name}s" in articles_df.columns
    }
    return mentions.withColumns(numeric_columns).drop(
        "tickers", "scores", "relevances", "place"
    )


def get_valid_readings(raw_readings: DataFrame) -> DataFrame:
    """Return all fear-and-greed readings with a valid ``time`` and a ``value`` between 0 and 100."""
    with_time = merge_epoch_column(
        raw_readings.filter("value BETWEEN 0 AND 100"), "epoch_seconds"
    )
    return (
        with_non_null_column(with_time, "time", F.col("update_time"))
        .withColumn("value", F.col("value").cast("int"))
        .drop("update_time")
    )


def readings(raw_readings: DataFrame) -> DataFrame:
    """Return the most recently ingested fear-and-greed ``value`` for each ``time``."""
    return get_latest_per_key(get_valid_readings(raw_readings), ["time"], ["value"])


def get_daily_fear_greed(raw_readings: DataFrame) -> DataFrame:
    """Return the last fear-and-greed ``value`` for each UTC ``day`` with a reading."""
    with_day = get_valid_readings(raw_readings).withColumn(
        "day", utc_day(F.col("time"))
    )
    return get_latest_per_key(with_day, ["day"], ["value"], ["time", *RECEIPT_ORDER])


def parse_snapshot_times(snapshots: DataFrame) -> DataFrame:
    """Parse ``last_update`` into ``time``, dropping index snapshots where parsing fails."""
    return with_non_null_column(snapshots, "time", parse_time(F.col("last_update")))


def _get_valid_index_levels(snapshots: DataFrame) -> DataFrame:
    return parse_snapshot_times(
        snapshots.filter((F.col("value") > 0) & finite(F.col("value")).isNotNull())
    )


def levels(snapshots: DataFrame) -> DataFrame:
    """Return the positive index ``value`` for each ``time``, breaking ties by highest ``fetch_id``."""
    return get_latest_per_key(
        _get_valid_index_levels(snapshots), ["time"], ["value"], ["fetch_id"]
    )


def get_daily_closes(snapshots: DataFrame) -> DataFrame:
    """Return the last index level as ``close`` for each UTC ``day`` with data."""
    with_day = _get_valid_index_levels(snapshots).withColumns(
        {"day": utc_day(F.col("time")), "close": F.col("value")}
    )
    return get_latest_per_key(with_day, ["day"], ["close"], ["time", "fetch_id"])


def coins(coin_records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest record for each coin ``id``."""
    return get_latest_per_key(coin_records.filter("id IS NOT NULL"), ["id"], columns)
