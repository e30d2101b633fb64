"""Explicit Spark DDL schemas for feed records and the collected tables.

Schemas are never inferred, so every batch has the same columns regardless of its contents.
"""

STATUS = "timestamp string, error_code string, error_message string, elapsed bigint, credit_count bigint"

CONSTITUENTS = "array<struct<weight: double, id: bigint, name: string, symbol: string, url: string>>"

FEAR_GREED_RECORD = (
    "value bigint, update_time string, timestamp string, value_classification string"
)

INDEX_RECORD = f"""
    value double, constituents {CONSTITUENTS}, value_24h_percentage_change double,
    last_update string, next_update string"""

INDEX_HISTORY_RECORD = f"value double, update_time string, constituents {CONSTITUENTS}"

CATEGORY_RECORD = """
    id string, name string, title string, description string, num_tokens bigint,
    avg_price_change double, market_cap double, volume double, last_updated string,
    market_cap_change double, volume_change double"""

_COIN_FIELDS = """
    id bigint, name string, symbol string, category string, description string, slug string,
    logo string, subreddit string, notice string,
    tags array<string>, {tag_names} array<string>, {tag_groups} array<string>,
    urls struct<
        announcement: array<string>, chat: array<string>, explorer: array<string>,
        facebook: array<string>, message_board: array<string>, reddit: array<string>,
        source_code: array<string>, technical_doc: array<string>, twitter: array<string>,
        website: array<string>>,
    platform struct<id: string, name: string, slug: string, symbol: string, token_address: string>,
    date_added string, twitter_username string, is_hidden bigint, date_launched string,
    contract_address array<struct<
        contract_address: string,
        platform: struct<
            coin: struct<id: string, name: string, slug: string, symbol: string>, name: string>>>,
    self_reported_circulating_supply double, self_reported_tags array<string>,
    self_reported_market_cap double, infinite_supply boolean"""

COIN_RECORD = _COIN_FIELDS.format(tag_names="`tag-names`", tag_groups="`tag-groups`")

# These two fields are hyphenated in the JSON and the lake, and use underscores everywhere else.
TAG_LIST_NAMES = {"tag-names": "tag_names", "tag-groups": "tag_groups"}

NEWS_RECORD = """
    title string, url string, time_published string, authors array<string>, summary string,
    banner_image string, source string, category_within_source string, source_domain string,
    topics array<struct<topic: string, relevance_score: string>>,
    overall_sentiment_score double, overall_sentiment_label string,
    ticker_sentiment array<struct<
        ticker: string, relevance_score: string, ticker_sentiment_score: string,
        ticker_sentiment_label: string>>"""

ETF_RECORD = """
    date string, totalNetInflow double, totalValueTraded double, totalNetAssets double,
    cumNetInflow double"""

# Fund columns of an ETF flow file, in header order.
FUNDS = (
    "IBIT",
    "FBTC",
    "BITB",
    "ARKB",
    "BTCO",
    "EZBC",
    "BRRR",
    "HODL",
    "BTCW",
    "GBTC",
    "BTC",
)

# Sort key for received rows; greater values are more recent.
RECEIPT_ORDER = ("fetched_at", "fetch_id", "item_no")

# Response ID, position in the response and fetch time. Rows with the same (fetch_id, item_no) are duplicates.
RECEIPT = "fetch_id bigint, item_no int, fetched_at timestamp"

# Pruned index snapshot schema that omits constituent names and URLs, which make up most of the data size.
INDEX_WEIGHTS = "fetch_id bigint, last_update string, constituents array<struct<weight: double, id: bigint>>"

TABLES = {
    "raw_files": "path string, feed string, folder string, modified_at timestamp, body string",
    "news_articles": f"{RECEIPT}, {NEWS_RECORD}",
    "index_snapshots": f"fetch_id bigint, fetched_at timestamp, {INDEX_RECORD}",
    "fear_greed_readings": f"""{RECEIPT},
        value bigint, value_classification string, update_time string, epoch_seconds string""",
    "coin_records": f"{RECEIPT}, {_COIN_FIELDS.format(tag_names='tag_names', tag_groups='tag_groups')}",
    "category_records": f"{RECEIPT}, {CATEGORY_RECORD}",
    "etf_totals": f"""{RECEIPT},
        trade_date string, total_net_inflow double, total_value_traded double,
        total_net_assets double, cum_net_inflow double""",
    "etf_flow_files": "file_id bigint, fetched_at timestamp, body string",
    "etf_flow_pages": "page_id bigint, fetched_at timestamp, html string",
    "lake_files": """
        path string, feed string, folder string, snapshot_name string, modified_at timestamp,
        size_bytes bigint""",
    "index_lake": """
        snapshot_name string, weight double, id bigint, name string, symbol string, url string,
        index_value double, percent_change_24h double, last_update bigint""",
}
