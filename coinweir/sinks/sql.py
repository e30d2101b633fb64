"""DuckDB reference SQL over the collected tables. Tests compare its results with those of the sink queries."""

from coinweir.functions.sql import to_utc
from coinweir.operators.sql import (
    EPOCH_TO_UPDATE_TIME,
    NEWS_TICKERS,
    NEWS_TOPICS,
    PARSE_TIME_COLUMNS,
    coin_table,
)
from coinweir.sources.sql import FILES_CTE, IS_DAILY, LATEST_FIRST_ORDER, PAGE_CELLS_CTE

NEWEST_SNAPSHOT = f"""
SELECT feed, folder, snapshot_name, path AS newest_path, {to_utc("modified_at")} AS modified_at,
    count(*) OVER same_snapshot AS file_count, (sum(size_bytes) OVER same_snapshot)::BIGINT AS total_bytes
FROM lake_files WHERE ends_with(path, '.parquet')
WINDOW same_snapshot AS (PARTITION BY feed, folder, snapshot_name)
QUALIFY row_number() OVER (PARTITION BY feed, folder ORDER BY {LATEST_FIRST_ORDER}) = 1"""

LAKE_PARQUET_SINK = f"""
SELECT fetched_at::DATE AS snapshot_date, if(fetched_at::DATE = max(fetched_at::DATE) OVER (), 2, 1) AS run_no,
    * EXCLUDE (fetched_at)
FROM ({PARSE_TIME_COLUMNS})"""

JSON_ARCHIVE_SINK = f"""
WITH {FILES_CTE}
SELECT feed, modified_at::DATE AS snapshot_date, path, record_count, flat_row_count
FROM files WHERE {IS_DAILY} AND problem IS NULL
QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date ORDER BY {LATEST_FIRST_ORDER}) = 1"""

CSV_EXPORT = f"""
SELECT nullif(COLUMNS('^(title|url|time_published|summary|source)$'), ''), overall_sentiment_score,
    nullif(COLUMNS('^(overall_sentiment_label|type|topic.*|ticker.*)$'), '')
FROM ({NEWS_TOPICS} UNION ALL BY NAME {NEWS_TICKERS})"""

CSV_EXPORT_QUOTED = f"""
SELECT concat('"', replace(strftime(update_time, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''), '","', value, '","',
    replace(value_classification, '"', '""'), '"') AS line
FROM ({EPOCH_TO_UPDATE_TIME})"""

ETF_FLOW_PAGES_TO_CSV = f"WITH {PAGE_CELLS_CTE} SELECT page_id, row_no, cell_no, signed_text AS cell_text FROM page_cells"

WAREHOUSE_APPEND = coin_table("coin_records")
