"""What the operator queries return, stated in DuckDB SQL over the collected tables. Tests compare the two."""

from coinweir.functions.sql import (
    join_distinct,
    json_fields,
    json_field,
    json_number,
    json_objects,
    json_text,
    json_whole,
    nanos_to_timestamp,
    qualify_latest_per_key,
    parse_double,
    reading_time,
    time_text,
    to_utc,
)
from coinweir.sources.sql import FILES_CTE, IS_DAILY, PAGE_CELLS_CTE

_ARTICLE_COLUMNS = "title, url, time_published, summary, source, overall_sentiment_score, overall_sentiment_label"
_LANDED_ARTICLE_COLUMNS = f"""
    {json_fields(json_text, "r", "title", "url", "time_published", "summary", "source")},
    {json_fields(json_number, "r", "overall_sentiment_score")},
    {json_fields(json_text, "r", "overall_sentiment_label")}"""
_LANDED_CONSTITUENT_COLUMNS = f"""
    {json_fields(json_number, "c", "weight")}, {json_fields(json_whole, "c", "id")},
    {json_fields(json_text, "c", "name", "symbol", "url")}"""
_ARTICLE_LISTING = f"""
    SELECT fetch_id, item_no, url, title, source, {time_text("time_published")} AS time_published,
        overall_sentiment_score
    FROM news_articles"""

INDEX_TABLE_COLUMNS = (
    "id AS coin_id, name AS coin_name, symbol, weight, url, index_value, last_update"
)


def typed_news(flat_rows: str) -> str:
    """Flat news rows with the warehouse table's types."""
    return f"""
    SELECT * REPLACE ({time_text("time_published")} AS time_published,
        {parse_double("ticker_sentiment_score")} AS ticker_sentiment_score)
    FROM ({flat_rows})"""


def landed_news(condition: str) -> str:
    """The news table rows of the landed files that meet ``condition``."""
    return typed_news(
        f"""
    WITH {FILES_CTE}, articles AS (SELECT {_LANDED_ARTICLE_COLUMNS}, r FROM records WHERE feed = 'news' AND ({condition}))
    SELECT {_ARTICLE_COLUMNS}, 'topic' AS type, {json_fields(json_text, "e", "topic")},
        {json_text("e", "relevance_score")} AS topic_relevance_score
    FROM (SELECT * EXCLUDE (r), unnest({json_objects("r", "topics")}) AS e FROM articles)
    UNION ALL BY NAME
    SELECT {_ARTICLE_COLUMNS}, 'ticker' AS type,
        {json_fields(json_text, "e", "ticker", "ticker_sentiment_score", "ticker_sentiment_label")}
    FROM (SELECT * EXCLUDE (r), unnest({json_objects("r", "ticker_sentiment")}) AS e FROM articles)"""
    )


def landed_constituents(condition: str, time_field: str) -> str:
    """The flat index rows of the landed files that meet ``condition``."""
    return f"""
    WITH {FILES_CTE}
    SELECT path, {_LANDED_CONSTITUENT_COLUMNS}, index_value, last_update
    FROM (SELECT path, {json_number("r", "value")} AS index_value,
        {time_text(json_text("r", time_field))} AS last_update,
            unnest({json_objects("r", "constituents")}) AS c
        FROM records WHERE feed = 'index' AND {condition})"""


def coin_table(records: str) -> str:
    """The coin table rows of ``records``, a relation shaped like ``coin_records``."""
    return f"""
    SELECT try_cast(id AS INT) AS id, name, symbol, category, description, slug, logo, subreddit, notice,
        {join_distinct("tags")} AS tags, {join_distinct("tag_names")} AS tag_names, {join_distinct("tag_groups")} AS tag_groups,
        {time_text("date_added")} AS date_added
    FROM {records}"""


OBJECT_TO_ROW = f"""
WITH {FILES_CTE}
SELECT path, {json_fields(json_whole, "r", "value")},
    {json_fields(json_text, "r", "update_time", "timestamp", "value_classification")}
FROM records WHERE feed = 'fear_greed' AND {IS_DAILY} AND payload_type = 'OBJECT'"""

KEYED_MAP_TO_ROWS = f"""
WITH {FILES_CTE}
SELECT path, {json_fields(json_whole, "r", "id")}, {json_fields(json_text, "r", "symbol")},
    {json_text(json_field("r", "platform"), "id")} AS platform_id,
    {json_fields(json_text, json_field("r", "platform"), "token_address")},
    {json_fields(json_whole, "r", "is_hidden")},
    {json_fields(json_number, "r", "self_reported_circulating_supply", "self_reported_market_cap")},
    try_cast({json_text("r", "infinite_supply")} AS BOOLEAN) AS infinite_supply
FROM records WHERE feed = 'coins' AND {IS_DAILY}"""

RECORD_ARRAY_TO_ROWS = f"""
WITH {FILES_CTE}
SELECT path, {json_fields(json_text, "r", "id", "name", "title", "description")},
    {json_fields(json_whole, "r", "num_tokens")},
    {json_fields(json_number, "r", "avg_price_change", "market_cap", "volume")},
    {json_fields(json_text, "r", "last_updated")},
    {json_fields(json_number, "r", "market_cap_change", "volume_change")}
FROM records WHERE feed = 'categories' AND {IS_DAILY}"""

MERGE_HISTORY_PAGES = f"""
WITH {FILES_CTE} SELECT path, {_LANDED_ARTICLE_COLUMNS} FROM records WHERE feed = 'news' AND folder = 'history'"""

INDEX_CONSTITUENTS_DAILY = f"""
SELECT fetch_id, place::INT AS place, c.weight, c.id, c.name, c.symbol, c.url, value AS index_value,
    value_24h_percentage_change AS percent_change_24h, {time_text("last_update")} AS last_update
FROM (SELECT *, unnest(constituents) AS c, generate_subscripts(constituents, 1) AS place FROM index_snapshots)
WHERE c IS NOT NULL"""

INDEX_CONSTITUENTS_HISTORY = landed_constituents("folder = 'history'", "update_time")

INDEX_CONSTITUENTS_LENIENT = f"""
WITH {FILES_CTE},
days AS (SELECT unnest(items) AS r FROM listed WHERE feed = 'index' AND folder = 'history'),
entries AS (
    SELECT {json_fields(json_number, "r", "value")}, {json_fields(json_text, "r", "update_time")},
        unnest({json_objects("r", "constituents")}) AS c
    FROM days)
SELECT value, id AS coin_id, name AS coin_name, symbol, weight, url, update_time
FROM (SELECT *, {_LANDED_CONSTITUENT_COLUMNS} FROM entries)"""

NEWS_TOPICS = f"""
SELECT {_ARTICLE_COLUMNS}, 'topic' AS type, e.topic, e.relevance_score AS topic_relevance_score
FROM (SELECT *, unnest(topics) AS e FROM news_articles) WHERE e IS NOT NULL"""

NEWS_TICKERS = f"""
SELECT {_ARTICLE_COLUMNS}, 'ticker' AS type, e.ticker, e.ticker_sentiment_score, e.ticker_sentiment_label
FROM (SELECT *, unnest(ticker_sentiment) AS e FROM news_articles) WHERE e IS NOT NULL"""

NEWS_LONG_TABLE = typed_news(f"{NEWS_TOPICS} UNION ALL BY NAME {NEWS_TICKERS}")

EPOCH_TO_UPDATE_TIME = f"""
SELECT fetch_id, item_no, {to_utc("fetched_at")} AS fetched_at, value, value_classification,
    {reading_time()} AS update_time
FROM fear_greed_readings"""

PARSE_TIME_COLUMNS = f"""
SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at, {time_text("last_updated")} AS last_updated)
FROM category_records"""

NANOS_TO_TIMESTAMP = f"SELECT * REPLACE ({nanos_to_timestamp('last_update')} AS last_update) FROM index_lake"

FLOOR_TIMES_TO_MILLIS = f"SELECT * REPLACE ({nanos_to_timestamp('last_update', 1_000_000)} AS last_update) FROM index_lake"

JOIN_DISTINCT_TAGS = f"""
SELECT fetch_id, item_no, id, {join_distinct("tags")} AS tags, {join_distinct("tag_names")} AS tag_names,
    {join_distinct("tag_groups")} AS tag_groups
FROM coin_records"""

ACCOUNTING_NEGATIVES = f"WITH {PAGE_CELLS_CTE} SELECT * FROM page_cells"

MART_FEAR_GREED = f"""
SELECT try_cast(value AS INT) AS value, value_classification, update_time FROM ({EPOCH_TO_UPDATE_TIME})"""

MART_INDEX = f"SELECT {INDEX_TABLE_COLUMNS} FROM ({INDEX_CONSTITUENTS_DAILY})"

MART_CATEGORIES = (
    f"SELECT * EXCLUDE (fetch_id, item_no, fetched_at) FROM ({PARSE_TIME_COLUMNS})"
)

MART_COIN_METADATA = coin_table("coin_records")

MART_NEWS = landed_news("true")

MART_ETF_TOTALS = f"""
WITH {FILES_CTE}
SELECT {json_fields(json_text, "r", "date")},
    {json_fields(json_number, "r", "totalNetInflow", "totalValueTraded", "totalNetAssets", "cumNetInflow")}
FROM records WHERE feed = 'etf' AND {IS_DAILY}"""

HISTORY_PLUS_DAILY = f"""
SELECT try_cast(value AS INT) AS value, value_classification, time AS update_time, origin,
    time IS NOT NULL AND count(DISTINCT origin) OVER (PARTITION BY time::DATE) = 2 AS day_in_both
FROM (SELECT *, {reading_time()} AS time, if(epoch_seconds IS NULL, 'daily', 'history') AS origin
    FROM fear_greed_readings)"""

PREVIOUS_DAY_SLICE = (
    f"SELECT * FROM ({_ARTICLE_LISTING}) WHERE time_published::DATE = DATE '2025-06-06'"
)

HISTORY_RANGE_SLICE = f"""
SELECT 'news' AS feed, fetch_id, item_no, {time_text("time_published")} AS event_time, url, NULL::DOUBLE AS index_value
FROM news_articles WHERE event_time BETWEEN TIMESTAMP '2024-05-05 01:30:00' AND TIMESTAMP '2025-06-07'
UNION ALL
SELECT 'index', fetch_id, NULL, {time_text("last_update")} AS event_time, NULL, value
FROM index_snapshots WHERE event_time BETWEEN TIMESTAMP '2025-06-07' - INTERVAL 365 DAY AND TIMESTAMP '2025-06-07'"""

TICKER_WATCHLIST_FILTER = f"""{_ARTICLE_LISTING}
WHERE list_has_all(list_transform(ticker_sentiment, lambda e: e.ticker), ['COIN', 'CRYPTO:BTC', 'FOREX:USD'])"""

COIN_UNIVERSE_FILTER = f"""
SELECT fetch_id, item_no, {to_utc("fetched_at")} AS fetched_at, id, name, symbol, category, slug,
    {time_text("date_added")} AS date_added
FROM coin_records WHERE id BETWEEN 1 AND 999"""

NEWEST_N_RECORDS = f"""
SELECT row_number() OVER (ORDER BY time DESC) AS place, value::INT AS value, value_classification, time AS update_time
FROM (SELECT *, {reading_time()} AS time FROM fear_greed_readings
    WHERE time IS NOT NULL AND value BETWEEN 0 AND 100 {qualify_latest_per_key("time")})
QUALIFY place <= 500"""
