"""Filter and paginate feed data for pipeline runs and queries."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinweir.functions.times import as_utc, parse_time
from coinweir.operators.evaluation import with_computed_once

# Default tickers, coin IDs and history ranges to track.
WATCHLIST = ("COIN", "CRYPTO:BTC", "FOREX:USD")
FIRST_COIN_ID, LAST_COIN_ID = 1, 999
INDEX_HISTORY = timedelta(days=365)
NEWS_HISTORY_START = as_utc(datetime(2024, 5, 5, 1, 30))

# Default dates for the named queries, fixed so that results don't depend on the current time.
LAST_RUN_DATE = date(2025, 6, 7)
LAST_BATCH_START = date(2025, 5, 15)


def _coarse_time_predicate(raw_time: Column, start: datetime, end: datetime) -> Column:
    """Build a coarse string predicate that matches every timestamp in the range, regardless of UTC offset."""
    lower_bound = start - timedelta(days=1)
    upper_bound = end + timedelta(days=2)
    iso_range = lower_bound.date().isoformat(), upper_bound.date().isoformat()
    compact_range = (day.replace("-", "") for day in iso_range)
    return raw_time.between(*iso_range) | raw_time.between(*compact_range)


def filter_time_range(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Parse ``column`` as a timestamp and keep the rows between ``start`` and ``end``, inclusive.

    A coarse predicate on the raw string is pushed down to the Parquet scan to skip row groups.
    """
    start, end = as_utc(start), as_utc(end)
    prefiltered = df.filter(_coarse_time_predicate(F.col(column), start, end))
    return with_computed_once(prefiltered, column, parse_time(F.col(column))).filter(
        F.col(column).between(start, end)
    )


def filter_previous_day(articles: DataFrame, run_date: date) -> DataFrame:
    """Return the articles published on the UTC day before ``run_date``, regardless of fetch time."""
    midnight = as_utc(run_date)
    return filter_time_range(
        articles,
        "time_published",
        midnight - timedelta(days=1),
        midnight - timedelta(microseconds=1),
    )


def backfill_range(
    snapshots: DataFrame,
    articles: DataFrame,
    end: datetime,
    index_history: timedelta = INDEX_HISTORY,
    news_start: datetime = NEWS_HISTORY_START,
) -> DataFrame:
    """Return the rows to backfill up to ``end``: an index lookback window and all news since ``news_start``."""
    index = filter_time_range(
        snapshots, "last_update", end - index_history, end
    ).selectExpr(
        "'index' AS feed",
        "fetch_id",
        "last_update AS event_time",
        "value AS index_value",
    )
    news = filter_time_range(articles, "time_published", news_start, end).selectExpr(
        "'news' AS feed", "fetch_id", "item_no", "time_published AS event_time", "url"
    )
    return news.unionByName(index, allowMissingColumns=True)


def filter_by_all_tickers(
    articles: DataFrame, tickers: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Return the articles that have a sentiment entry for every ticker in ``tickers``."""
    for ticker in tickers:
        articles = articles.filter(F.array_contains("ticker_sentiment.ticker", ticker))
    return articles


def filter_coin_universe(
    coins: DataFrame, first_id: int = FIRST_COIN_ID, last_id: int = LAST_COIN_ID
) -> DataFrame:
    """Return the rows in the tracked coin ID range, inclusive. Missing IDs are ignored."""
    return coins.filter(F.col("id").between(first_id, last_id))


def split_by_fetch_time(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those fetched before ``cutoff`` and those fetched on or after it."""
    is_before_cutoff = F.col("fetched_at") < as_utc(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def page(
    df: DataFrame, order_by: Sequence[Column], start: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows from the 1-based position ``start``, with the row number in ``place``.

    Each task keeps only its top N rows, so the window only numbers rows up to the end of this page.
    """
    if start < 1 or limit < 0:
        raise ValueError("A page starts at 1 or later and can't have a negative size.")
    top_rows = df.orderBy(*order_by).limit(start + limit - 1)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return top_rows.select(row_number.alias("place"), "*").filter(
        F.col("place") >= start
    )
