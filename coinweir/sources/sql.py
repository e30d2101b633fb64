"""What the source queries return, stated in DuckDB SQL over the collected tables. Tests compare the two."""

from coinweir.functions.sql import (
    iso_date,
    json_fields,
    json_field,
    json_objects,
    json_text,
    json_whole,
    parse_double,
    time_text,
    to_utc,
)
from coinweir.schemas import FUNDS

IS_DAILY = "folder = 'daily'"
IS_HISTORY = "folder = 'history' AND feed IN ('fear_greed', 'index', 'news') AND contains(file_name, 'historical')"
LATEST_FIRST_ORDER = "modified_at DESC, path DESC"

DOCUMENTS_CTE = f"""
documents AS (
    SELECT path, feed, folder, {to_utc("modified_at")} AS modified_at, strlen(body) AS size_bytes,
        string_split(path, '/')[-1] AS file_name, left(string_split(path, '/')[-1], -5) AS stem,
        CASE WHEN json_type(try_cast(body AS JSON)) IN ('OBJECT', 'ARRAY') THEN try_cast(body AS JSON) END AS doc
    FROM raw_files WHERE ends_with(path, '.json'))"""

FILES_CTE = f"""{DOCUMENTS_CTE},
payloads AS (
    SELECT *, CASE
        WHEN feed = 'news' THEN coalesce({json_field("doc", "feed")}, {json_field("doc", "feeds")})
        WHEN list_has_any(json_keys(doc), ['data', 'status']) THEN {json_field("doc", "data")}
        ELSE doc END AS payload
    FROM documents
    WHERE feed IN ('fear_greed', 'index', 'categories', 'coins', 'news', 'etf') AND folder IN ('daily', 'history')),
listed AS (
    SELECT *, CASE
        WHEN json_type(payload) = 'ARRAY' THEN
            CASE WHEN feed <> 'index' OR folder <> 'daily' THEN json_extract(payload, '$[*]') END
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN feed IN ('categories', 'coins', 'etf') THEN json_extract(payload, '$.*')
        WHEN feed = 'fear_greed' OR (feed = 'index' AND folder = 'daily') THEN
            CASE WHEN len(json_keys(payload)) = 0 THEN []::JSON[] ELSE [payload] END
        END AS items
    FROM payloads),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN payload IS NULL THEN 'no_payload'
        WHEN items IS NULL OR len(list_filter(items, lambda r: json_type(r) = 'OBJECT')) < len(items)
        THEN 'wrong_shape' END AS problem
    FROM listed),
records AS (
    SELECT path, feed, folder, modified_at, file_name, json_type(payload) AS payload_type, unnest(items) AS r
    FROM judged WHERE problem IS NULL),
sized_records AS (
    SELECT *, CASE feed WHEN 'index' THEN len({json_objects("r", "constituents")})
        WHEN 'news' THEN len({json_objects("r", "topics")}) + len({json_objects("r", "ticker_sentiment")})
        ELSE 1 END AS flat_rows
    FROM records),
files AS (
    SELECT path, feed, folder, modified_at, file_name, stem, problem,
        CASE WHEN problem IS NULL THEN coalesce(record_total, 0) END AS record_count,
        CASE WHEN problem IS NULL THEN coalesce(row_total, 0)::BIGINT END AS flat_row_count,
        CASE WHEN problem IS NOT NULL THEN 'rejected' WHEN row_total > 0 THEN 'loaded' ELSE 'empty' END AS status
    FROM judged LEFT JOIN (
        SELECT path, count(*) AS record_total, sum(flat_rows) AS row_total FROM sized_records GROUP BY path
    ) USING (path))"""

FLOW_LINES_CTE = rf"""
flow_cells AS (
    SELECT file_id, fetched_at, line_no, string_split(line, ',') AS cells
    FROM etf_flow_files, unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY AS lines(line, line_no)
    WHERE line_no > 1),
flow_lines AS (
    SELECT file_id, fetched_at, line_no, try_strptime(cells[1], '%d %b %Y')::DATE AS "Date",
        {", ".join(f"{parse_double(f'cells[{place}]')} AS {name}" for place, name in enumerate((*FUNDS, "Total"), 2))}
    FROM flow_cells
    WHERE regexp_full_match(cells[1], '\d\d? [A-Z][a-z][a-z] \d{{4}}') AND "Date" IS NOT NULL)"""

PAGE_CELLS_CTE = r"""
page_rows AS (
    SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS row_no, markup
    FROM etf_flow_pages, unnest(regexp_extract_all(
        regexp_extract(html, '(?is)<tbody\b[^>]*>(.*?)</tbody>', 1), '(?is)<tr\b[^>]*>(.*?)</tr>', 1)
    ) WITH ORDINALITY AS table_rows(markup, place)
    WHERE place > 1 AND regexp_matches(markup, '(?i)<td\b')),
page_cells AS (
    SELECT page_id, row_no, cell_no::INT AS cell_no, regexp_replace(cell, '<[^>]*>', '', 'g')
        .replace('&nbsp;', chr(160)).replace('&quot;', '"').replace('&lt;', '<').replace('&gt;', '>')
        .replace('&#45;', '-').replace('&amp;', '&').regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS cell_text,
        CASE WHEN regexp_full_match(cell_text, '(?s)\(\d.*\)') THEN '-' || cell_text[2:-2]
            ELSE cell_text END AS signed_text
    FROM page_rows,
        unnest(regexp_extract_all(markup, '(?is)<td\b[^>]*>(.*?)</td>', 1)) WITH ORDINALITY AS cells(cell, cell_no))"""

JSON_DOCUMENT_SCAN = f"""
WITH {DOCUMENTS_CTE},
keyed AS (
    SELECT *, {json_field("doc", "status")} AS status,
        list_filter(['data', 'feed', 'feeds'], lambda key: json_type(doc, '$.' || key) <> 'NULL')[1] AS payload_key
    FROM documents)
SELECT path, feed, doc IS NOT NULL AS parsed, payload_key,
    CASE WHEN json_type(doc, '$.' || payload_key) IN ('OBJECT', 'ARRAY') THEN lower(json_type(doc, '$.' || payload_key))
        WHEN payload_key IS NOT NULL THEN 'scalar'
        WHEN NOT list_has_any(json_keys(doc), ['data', 'feed', 'feeds', 'status']) THEN lower(json_type(doc))
        END AS payload_kind,
    {time_text(json_text("status", "timestamp"))} AS status_time,
    {json_fields(json_text, "status", "error_code", "error_message")},
    {json_fields(json_whole, "status", "elapsed", "credit_count")}
FROM keyed"""

FILE_CATALOG = rf"""
WITH {DOCUMENTS_CTE}, named AS (SELECT *, regexp_extract(file_name, '\d{{4}}-\d\d-\d\d') AS date_text FROM documents)
SELECT path, feed, folder, file_name, stem, {iso_date("date_text")} AS name_date, modified_at, size_bytes,
    row_number() OVER (PARTITION BY feed, folder ORDER BY {LATEST_FIRST_ORDER}) AS recency
FROM named"""


def _build_latest_file_query(condition: str) -> str:
    return f"""
    WITH {FILES_CTE}
    SELECT path, feed, folder, modified_at, problem, record_count, flat_row_count FROM files WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY {LATEST_FIRST_ORDER}) = 1"""


LATEST_RAW_SNAPSHOT = _build_latest_file_query(IS_DAILY)
LATEST_HISTORY_SNAPSHOT = _build_latest_file_query(IS_HISTORY)

ETF_FLOWS_CSV_SCAN = (
    f"WITH {FLOW_LINES_CTE} SELECT * EXCLUDE (fetched_at, line_no) FROM flow_lines"
)

HTML_TABLE_ROWS = (
    f"WITH {PAGE_CELLS_CTE} SELECT page_id, row_no, cell_no, cell_text FROM page_cells"
)
