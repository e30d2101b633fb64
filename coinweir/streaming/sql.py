"""Batch DuckDB reference queries that tests compare with the streaming jobs' final results."""

from coinweir.analytics.sql import READINGS, SNAPSHOTS
from coinweir.functions.sql import (
    fear_greed_band,
    parse_double,
    reading_time,
    time_text,
    to_utc,
)
from coinweir.plans.sql import ALL_FILES_LOAD

_ENTRIES_CTE = f"""
entries AS (
    SELECT url, {time_text("time_published")} AS time, {to_utc("fetched_at")} AS fetched, e.ticker,
        {parse_double("e.ticker_sentiment_score")} AS score
    FROM (SELECT *, unnest(ticker_sentiment) AS e FROM news_articles)
    WHERE url IS NOT NULL AND time IS NOT NULL AND e.ticker IS NOT NULL)"""

INCREMENTAL_INGEST = f"SELECT * FROM ({ALL_FILES_LOAD}) WHERE feed <> 'etf'"

# Deduplication emits one of these rows per URL; which one depends on arrival order.
ARTICLE_COPIES = f"""
SELECT url, fetch_id, item_no, title, source, overall_sentiment_score, {time_text("time_published")} AS time_published
FROM news_articles WHERE url IS NOT NULL"""

STREAM_TICKER_HOURLY_SENTIMENT = f"""
WITH {_ENTRIES_CTE}
SELECT ticker, date_trunc('hour', time) AS hour_start, count(*) AS mention_count, avg(score) AS avg_score,
    min(score) AS min_score, max(score) AS max_score
FROM (SELECT DISTINCT url, time, ticker, score FROM entries WHERE fetched <= time + INTERVAL 48 HOUR) GROUP BY ALL"""

STREAM_NEWS_BURSTS = f"""
WITH {_ENTRIES_CTE},
marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY ticker ORDER BY time) + INTERVAL 60 MINUTE AS after_pause
    FROM (SELECT DISTINCT ticker, url, time FROM entries))
SELECT ticker, min(time) AS burst_start, max(time) AS burst_end, count(*) AS mention_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY time) AS run FROM marked)
GROUP BY ticker, run HAVING count(*) >= 3"""

STREAM_FEAR_GREED_ALERTS = f"""
WITH {READINGS}, banded AS (SELECT time, value, {fear_greed_band("value")} AS band FROM readings)
SELECT time AS alert_time, value, band, lag(time) OVER series AS previous_time,
    lag(value) OVER series AS previous_value,
    lag(band) OVER series AS previous_band
FROM banded WINDOW series AS (ORDER BY time) QUALIFY band <> previous_band"""

STREAM_LATEST_COIN_WEIGHTS = f"""
WITH {SNAPSHOTS}
SELECT c.id AS coin_id, c.name AS coin_name, c.symbol, c.weight, min(time) OVER (PARTITION BY c.id) AS first_seen,
    time AS last_seen, rank() OVER (ORDER BY time DESC, fetch_id DESC) = 1 AS in_index
FROM (SELECT time, fetch_id, unnest(constituents) AS c, generate_subscripts(constituents, 1) AS place FROM snapshots)
WHERE time IS NOT NULL AND c.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY time DESC, fetch_id DESC, place) = 1"""

STREAM_INDEX_MOOD_JOIN = f"""
WITH {SNAPSHOTS},
readings AS (
    SELECT DISTINCT {reading_time()} AS reading_time, try_cast(value AS INT) AS fear_greed
    FROM fear_greed_readings WHERE value BETWEEN 0 AND 100)
SELECT fetch_id, time AS last_update, value AS index_value, reading_time, fear_greed
FROM snapshots LEFT JOIN readings ON reading_time <= time AND reading_time > time - INTERVAL 60 MINUTE
WHERE time IS NOT NULL"""
