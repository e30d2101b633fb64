"""What the checks return, stated in DuckDB SQL over the collected tables. Tests compare the two."""

from coinweir.functions.sql import (
    finite_or_null,
    iso_date,
    parse_double,
    time_text,
    to_utc,
)
from coinweir.operators.sql import INDEX_CONSTITUENTS_DAILY
from coinweir.sources.sql import FILES_CTE, IS_DAILY, LATEST_FIRST_ORDER

PAYLOAD_SHAPE_CHECK = f"""
WITH {FILES_CTE}
SELECT path, feed, folder, coalesce(problem, if(flat_row_count = 0, 'empty', 'ok')) AS verdict, record_count,
    flat_row_count
FROM files"""

SKIP_EMPTY_PAYLOADS = f"""
WITH {FILES_CTE} SELECT path, feed, folder, record_count, flat_row_count FROM files WHERE flat_row_count > 0"""

SCHEMA_DRIFT_REPORT = f"""
WITH {FILES_CTE},
fields AS (
    SELECT path, feed, folder, modified_at, unnest(json_keys(r)) AS field, unnest(json_type(r, '$.*')) AS held
    FROM records)
SELECT feed, folder, field,
    CASE WHEN held = 'VARCHAR' THEN 'string' WHEN held IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(held) END AS kind,
    count(*) AS record_count, count(DISTINCT path) AS file_count,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM fields GROUP BY ALL"""

FEED_GAPS = f"""
WITH {FILES_CTE},
covered AS (SELECT DISTINCT feed, modified_at::DATE AS day FROM files WHERE {IS_DAILY} AND problem IS NULL),
gaps AS (SELECT feed, day + 1 AS gap_start, lead(day) OVER (PARTITION BY feed ORDER BY day) - 1 AS gap_end FROM covered)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
    (SELECT count(*) FROM files
        WHERE files.feed = gaps.feed AND {IS_DAILY}
            AND modified_at::DATE BETWEEN gap_start AND gap_end) AS rejected_files
FROM gaps WHERE gap_start <= gap_end"""

UNLOADED_FILES = f"""
WITH {FILES_CTE},
loads AS (
    SELECT feed, folder, snapshot_name AS stem, max({to_utc("modified_at")}) AS loaded_at
    FROM lake_files WHERE ends_with(path, '.parquet') GROUP BY ALL)
SELECT path, feed, folder, modified_at, if(loaded_at IS NULL, 'missing', 'stale') AS status, loaded_at, flat_row_count
FROM files LEFT JOIN loads USING (feed, folder, stem)
WHERE flat_row_count > 0 AND (loaded_at IS NULL OR modified_at > loaded_at)"""

DAILY_RUN_LEDGER = f"""
WITH {FILES_CTE},
daily AS (SELECT *, modified_at::DATE AS day FROM files WHERE {IS_DAILY}),
calendar AS (
    SELECT feed, unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS run_date
    FROM daily GROUP BY feed),
taken AS (
    SELECT *, count(*) FILTER (day = run_date) OVER (PARTITION BY feed,
        run_date) - (day = run_date)::INT AS files_missed
    FROM calendar JOIN daily USING (feed) WHERE day <= run_date
    QUALIFY row_number() OVER (PARTITION BY feed, run_date ORDER BY {LATEST_FIRST_ORDER}) = 1),
runs AS (
    SELECT *, if(path = lag(path) OVER (PARTITION BY feed ORDER BY run_date), 'unchanged', status) AS outcome
    FROM taken)
SELECT feed, run_date, path, outcome AS status, if(outcome = 'loaded', flat_row_count, 0) AS rows_written, files_missed,
    coalesce(if(feed = 'etf', arg_max(flat_row_count, run_date) FILTER (outcome = 'loaded') OVER so_far,
        sum(flat_row_count) FILTER (outcome = 'loaded') OVER so_far), 0)::BIGINT AS table_rows
FROM runs WINDOW so_far AS (PARTITION BY feed ORDER BY run_date)"""

MISSING_FIELD_AUDIT = f"""
SELECT fetch_id, place, id AS coin_id, last_update,
    CASE WHEN name IS NULL AND symbol IS NULL THEN 'both' WHEN name IS NULL THEN 'name' ELSE 'symbol' END AS missing
FROM ({INDEX_CONSTITUENTS_DAILY}) WHERE name IS NULL OR symbol IS NULL"""

INDEX_WEIGHT_CHECK = f"""
WITH entries AS (SELECT fetch_id, unnest(constituents) AS c FROM index_snapshots)
SELECT fetch_id, count(c)::INT AS constituent_count, (count(c) - count({finite_or_null("c.weight")}))::INT AS null_weights,
    (count(c.id) - count(DISTINCT c.id))::INT AS repeated_ids,
    round(coalesce(sum({finite_or_null("c.weight")}), 0), 4) AS weight_sum,
    null_weights = 0 AND repeated_ids = 0 AND weight_sum BETWEEN 99.5 AND 100.5 AS passed
FROM index_snapshots LEFT JOIN entries USING (fetch_id) GROUP BY fetch_id"""


def _batch_sizes(feed: str, table: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, fetch_id, max({to_utc("fetched_at")}) AS fetched_at, count(*) AS row_count,
        count(DISTINCT item_no) AS item_count, len(list_distinct(flatten(list(filled))))::INT AS column_count
    FROM (SELECT fetch_id, item_no, fetched_at, list_filter(json_keys(to_json(received)), lambda name:
            name NOT IN ('fetch_id', 'item_no', 'fetched_at') AND json_type(to_json(received), '$.' || name) <> 'NULL'
        ) AS filled FROM {table} AS received)
    GROUP BY fetch_id"""


BATCH_ROW_COUNTS = f"""
{_batch_sizes("news", "news_articles")} UNION ALL {_batch_sizes("fear_greed", "fear_greed_readings")}
UNION ALL {_batch_sizes("coins", "coin_records")} UNION ALL {_batch_sizes("categories", "category_records")}
UNION ALL {_batch_sizes("etf", "etf_totals")}"""

TIME_COLUMN_AUDIT = rf"""
WITH texts(column_name, written) AS (
    SELECT 'last_update', last_update FROM index_snapshots
    UNION ALL SELECT 'last_updated', last_updated FROM category_records
    UNION ALL SELECT 'update_time', update_time FROM fear_greed_readings
    UNION ALL SELECT 'date_added', date_added FROM coin_records
    UNION ALL SELECT 'time_published', time_published FROM news_articles)
SELECT column_name,
    CASE WHEN written IS NULL THEN 'missing' WHEN time IS NULL THEN 'unreadable'
        WHEN NOT contains(written, '-') THEN 'compact' WHEN ends_with(written, 'Z') THEN 'iso_utc'
        WHEN regexp_matches(written, '[+-]\d\d:\d\d$') THEN 'iso_offset' ELSE 'iso_plain' END AS form,
    count(*) AS value_count, min(time) AS earliest, max(time) AS latest
FROM (SELECT *, {time_text("written")} AS time FROM texts) GROUP BY ALL"""

FEED_FRESHNESS = f"""
WITH figures(feed, fetched_at, time) AS (
    SELECT 'index', fetched_at, {time_text("last_update")} FROM index_snapshots
    UNION ALL SELECT 'fear_greed', fetched_at, {time_text("update_time")} FROM fear_greed_readings
    UNION ALL SELECT 'categories', fetched_at, {time_text("last_updated")} FROM category_records
    UNION ALL SELECT 'news', fetched_at, max({time_text("time_published")})
        FROM news_articles GROUP BY fetch_id, fetched_at
    UNION ALL SELECT 'etf', fetched_at, (max({iso_date("trade_date")}) + 1)::TIMESTAMP
        FROM etf_totals GROUP BY fetch_id, fetched_at),
ages AS (SELECT *, epoch_us(fetched_at) // 1000 - epoch_ms(time) AS age FROM figures)
SELECT feed, {to_utc("fetched_at")}::DATE AS day, count(*) AS row_count, avg(age) / 1000 AS avg_age_seconds,
    max(age) / 1000 AS max_age_seconds, count(*) FILTER (age > 86400000) AS stale_count,
    count(*) FILTER (age < 0) AS early_count
FROM ages WHERE age IS NOT NULL GROUP BY ALL"""

NEWS_LABEL_AUDIT = f"""
WITH deliveries AS (SELECT DISTINCT ON (fetch_id, item_no) * FROM news_articles),
scores(level, score, label) AS (
    SELECT 'overall', {finite_or_null("overall_sentiment_score")}, overall_sentiment_label FROM deliveries
    UNION ALL
    SELECT 'ticker', {parse_double("e.ticker_sentiment_score")}, e.ticker_sentiment_label
    FROM (SELECT unnest(ticker_sentiment) AS e FROM deliveries)),
expected AS (
    SELECT *, CASE WHEN score <= -0.35 THEN 'Bearish' WHEN score <= -0.15 THEN 'Somewhat-Bearish'
        WHEN score < 0.15 THEN 'Neutral' WHEN score < 0.35 THEN 'Somewhat-Bullish' ELSE 'Bullish' END AS expected_label,
        replace(lower(trim(label, ' ')), '_', '-') = lower(expected_label) AS alike
    FROM scores WHERE score IS NOT NULL)
SELECT level, expected_label, count(*) AS checked, count(*) FILTER (label IS NULL) AS unlabelled,
    count(*) FILTER (label = expected_label) AS matching,
    count(*) FILTER (label <> expected_label AND alike) AS misspelt,
    count(*) FILTER (NOT alike) AS wrong
FROM expected GROUP BY ALL"""

BACKFILL_PROGRESS = f"""
SELECT fetch_id, count(DISTINCT item_no) AS article_count,
    count(DISTINCT item_no) FILTER (time IS NULL) AS unreadable_count,
    min(time) AS oldest_published, min(time) - INTERVAL 1 MINUTE AS resume_at,
    coalesce(min(time) <= TIMESTAMP '2024-05-05 01:30:00', false) AS reached_start
FROM (SELECT *, {time_text("time_published")} AS time FROM news_articles) GROUP BY fetch_id"""

BACKFILL_WINDOW_COVERAGE = f"""
WITH windows AS (
    SELECT (n + 1)::INT AS window_no, TIMESTAMP '2025-06-07' + to_days((9 * n - 365)::INT) AS window_start,
        least(window_start + INTERVAL 9 DAY, TIMESTAMP '2025-06-07') AS window_end
    FROM range(41) AS numbers(n)),
snapshots AS (SELECT {time_text("last_update")} AS time, list_count(constituents) AS listed FROM index_snapshots)
SELECT window_no, window_start, window_end, count(time) AS snapshot_count, count(DISTINCT time::DATE) AS days_covered,
    coalesce(sum(listed), 0)::BIGINT AS constituent_count
FROM windows LEFT JOIN snapshots ON time >= window_start AND time < window_end GROUP BY ALL"""
