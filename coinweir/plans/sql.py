"""DuckDB reference queries over the collected tables. Tests compare their results with the jobs' output."""

from coinweir.functions.sql import (
    finite_or_null,
    join_distinct,
    json_fields,
    json_text,
    json_whole,
    qualify_latest_per_key,
    reading_time,
    time_text,
    to_utc,
)
from coinweir.operators.sql import (
    FLOOR_TIMES_TO_MILLIS,
    INDEX_TABLE_COLUMNS,
    MART_ETF_TOTALS,
    NANOS_TO_TIMESTAMP,
    RECORD_ARRAY_TO_ROWS,
    coin_table,
    landed_constituents,
    landed_news,
)
from coinweir.sources.sql import FILES_CTE, IS_DAILY, IS_HISTORY, LATEST_FIRST_ORDER

_READING_TIME = reading_time(json_text("r", "timestamp"), json_text("r", "update_time"))
_LATEST_PER_FEED = (
    f"QUALIFY row_number() OVER (PARTITION BY feed ORDER BY {LATEST_FIRST_ORDER}) = 1"
)
_IS_FIRST_BATCH = f"{to_utc('fetched_at')} < TIMESTAMP '2025-05-15'"


def _load_report(filter_clause: str) -> str:
    return f"""
    WITH {FILES_CTE},
    time_fields AS (
        SELECT *, json_extract_string(r, '$.' || CASE feed WHEN 'categories' THEN 'last_updated'
            WHEN 'coins' THEN 'date_added' WHEN 'news' THEN 'time_published'
            WHEN 'index' THEN if(folder = 'daily', 'last_update', 'update_time') END) AS time_field
        FROM sized_records WHERE flat_rows > 0),
    spans AS (
        SELECT path, min(time) AS first_time, max(time) AS last_time
        FROM (SELECT path, if(feed = 'fear_greed', {_READING_TIME}, {time_text("time_field")}) AS time FROM time_fields)
        GROUP BY path)
    SELECT feed, path, status, coalesce(flat_row_count, 0) AS row_count, first_time, last_time
    FROM files LEFT JOIN spans USING (path) {filter_clause}"""


def _landed_readings(condition: str) -> str:
    return f"""
    WITH {FILES_CTE}
    SELECT try_cast({json_whole("r", "value")} AS INT) AS value, {json_fields(json_text, "r", "value_classification")},
        {_READING_TIME} AS update_time
    FROM records WHERE feed = 'fear_greed' AND {condition}"""


DAILY_LOAD = _load_report(f"WHERE {IS_DAILY} {_LATEST_PER_FEED}")
HISTORY_BACKFILL = _load_report(f"WHERE {IS_HISTORY} {_LATEST_PER_FEED}")
ALL_FILES_LOAD = _load_report("")

FEAR_GREED_LOAD = _landed_readings(IS_DAILY)
FEAR_GREED_HISTORY_LOAD = _landed_readings(IS_HISTORY)

INDEX_LOAD = f"SELECT {INDEX_TABLE_COLUMNS} FROM ({landed_constituents(IS_DAILY, 'last_update')})"
INDEX_HISTORY_LOAD = f"SELECT {INDEX_TABLE_COLUMNS} FROM ({landed_constituents(IS_HISTORY, 'update_time')})"

NEWS_LOAD = landed_news(IS_DAILY)
NEWS_HISTORY_LOAD = landed_news(IS_HISTORY)

CATEGORIES_LOAD = f"""
SELECT * EXCLUDE (path) REPLACE ({time_text("last_updated")} AS last_updated) FROM ({RECORD_ARRAY_TO_ROWS})"""

COIN_METADATA_LOAD = coin_table(f"""(
    WITH {FILES_CTE}
    SELECT {json_fields(json_whole, "r", "id")},
        {json_fields(json_text, "r", "name", "symbol", "category", "description")},
        {json_fields(json_text, "r", "slug", "logo", "subreddit", "notice", "date_added")},
        json_extract_string(r, '$.tags[*]') AS tags, json_extract_string(r, '$."tag-names"[*]') AS tag_names,
        json_extract_string(r, '$."tag-groups"[*]') AS tag_groups
    FROM records WHERE feed = 'coins' AND {IS_DAILY})""")

ETF_TOTALS_LOAD = f"""{MART_ETF_TOTALS} AND path = (
    SELECT path FROM files WHERE feed = 'etf' AND {IS_DAILY} AND record_count > 0 ORDER BY {LATEST_FIRST_ORDER} LIMIT 1)"""

COLLECTED_TABLE_BUILD = f"""
WITH {FILES_CTE}
SELECT feed, count(*) AS row_count, min(modified_at) AS first_fetched_at, max(modified_at) AS last_fetched_at
FROM records GROUP BY feed"""

LAKE_SNAPSHOT_SCAN = f"""{NANOS_TO_TIMESTAMP} WHERE snapshot_name = (
    SELECT snapshot_name FROM lake_files WHERE feed = 'index' AND {IS_DAILY} AND ends_with(path, '.parquet')
    ORDER BY {LATEST_FIRST_ORDER} LIMIT 1)"""

LAKE_SNAPSHOT_PUBLISH = f"SELECT {INDEX_TABLE_COLUMNS} FROM ({LAKE_SNAPSHOT_SCAN})"

WAREHOUSE_REBUILD_FROM_LAKE = (
    f"SELECT {INDEX_TABLE_COLUMNS} FROM ({NANOS_TO_TIMESTAMP})"
)

NEWS_ARTICLE_UPSERT = f"""
SELECT url, title, source, {time_text("time_published")} AS time_published, overall_sentiment_score,
    overall_sentiment_label, min({to_utc("fetched_at")}) OVER article AS first_fetched_at,
    max({to_utc("fetched_at")}) OVER article AS last_fetched_at,
    count(DISTINCT (fetch_id, item_no)) OVER article AS deliveries
FROM news_articles WHERE url IS NOT NULL WINDOW article AS (PARTITION BY url) {qualify_latest_per_key("url")}"""

COIN_DIMENSION_UPSERT = f"""
WITH sides AS (
    SELECT id, {_IS_FIRST_BATCH} AS is_stored, {to_utc("fetched_at")} AS fetched,
        struct_pack(name, symbol, category, slug, notice, tags := {join_distinct("tags")}) AS coin
    FROM coin_records WHERE id IS NOT NULL {qualify_latest_per_key("id, is_stored")})
SELECT id, unnest(coalesce(batch.coin, stored.coin)), coalesce(batch.fetched, stored.fetched) AS fetched_at,
    CASE WHEN stored.coin IS NULL THEN 'inserted' WHEN batch.coin IS NULL THEN 'kept'
        WHEN batch.coin IS DISTINCT FROM stored.coin THEN 'updated' ELSE 'unchanged' END AS action
FROM (FROM sides WHERE is_stored) AS stored FULL JOIN (FROM sides WHERE NOT is_stored) AS batch USING (id)"""

COIN_METADATA_HISTORY = f"""
WITH sightings AS (
    SELECT id, {to_utc("fetched_at")} AS valid_from,
        struct_pack(name, symbol, category, notice, tags := {join_distinct("tags")}) AS coin
    FROM coin_records WHERE id IS NOT NULL {qualify_latest_per_key("id, fetched_at")}),
openings AS (FROM sightings QUALIFY coin IS DISTINCT FROM lag(coin) OVER (PARTITION BY id ORDER BY valid_from))
SELECT id, (row_number() OVER history)::INT AS version, unnest(coin), valid_from,
    lead(valid_from) OVER history AS valid_to
FROM openings WINDOW history AS (PARTITION BY id ORDER BY valid_from)"""

INDEX_TABLE_COMPACTION = f"""
SELECT {INDEX_TABLE_COLUMNS}, count(*) OVER (PARTITION BY last_update, id) AS copies
FROM ({FLOOR_TIMES_TO_MILLIS}) WHERE id IS NOT NULL AND last_update IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY last_update, id ORDER BY snapshot_name DESC,
    {finite_or_null("weight")} DESC NULLS LAST, {finite_or_null("index_value")} DESC NULLS LAST,
    name DESC NULLS LAST, symbol DESC NULLS LAST, url DESC NULLS LAST) = 1"""
