"""Read-only queries that run individual load steps and filters on the collected tables in ``data_dir``."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.analytics.entities import get_valid_readings
from coinweir.functions.json_values import json_container_type
from coinweir.functions.text import signed_amount
from coinweir.functions.times import as_utc
from coinweir.operators import documents, marts, normalize, selection, unnest
from coinweir.operators.evaluation import repartition_if_needed
from coinweir.operators.latest import get_latest_per_key
from coinweir.plans.feeds import (
    CATEGORIES,
    COINS,
    ETF,
    FEAR_GREED,
    INDEX_HISTORY,
    NEWS,
    NEWS_HISTORY,
    Feed,
)
from coinweir.sources import flows, landing
from coinweir.sources.tables import read_table, read_tables

_ARTICLE_LISTING_COLUMNS = (
    "fetch_id",
    "item_no",
    "url",
    "title",
    "source",
    "time_published",
    "overall_sentiment_score",
)


def _read_landed_files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all JSON files in the feed's folder, regardless of file name."""
    files = landing.filter_json_files(read_table(spark, data_dir, "raw_files"))
    return repartition_if_needed(
        files.filter((F.col("feed") == feed.name) & (F.col("folder") == feed.folder)),
        "path",
    )


def _parse_records(files: DataFrame, feed: Feed) -> DataFrame:
    return unnest.explode_records(
        documents.with_typed_records(files, feed.record_schema, feed.name), ["path"]
    )


def _read_landed_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _parse_records(_read_landed_files(spark, data_dir, feed), feed)


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each landed file's payload as a compact JSON string, or null if it has none."""
    files = repartition_if_needed(
        landing.filter_feed_files(read_table(spark, data_dir, "raw_files")), "path"
    )
    return documents.with_payload(files).select(
        "path", "feed", F.to_json("payload").alias("payload")
    )


def object_to_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per Fear & Greed reading whose payload is a single JSON object."""
    payloads = documents.with_payload(_read_landed_files(spark, data_dir, FEAR_GREED))
    return _parse_records(
        payloads.filter(json_container_type(F.col("payload")) == "object"), FEAR_GREED
    )


def keyed_map_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ID-keyed coin metadata files into rows, including the lake-only supply and platform fields."""
    return _read_landed_records(spark, data_dir, COINS).selectExpr(
        "path",
        "id",
        "symbol",
        "platform.id AS platform_id",
        "platform.token_address",
        "is_hidden",
        "self_reported_circulating_supply",
        "self_reported_market_cap",
        "infinite_supply",
    )


def record_array_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per record in the landed category files."""
    return _read_landed_records(spark, data_dir, CATEGORIES)


def merge_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the articles from all news history files, keeping duplicates from overlapping pages."""
    return _read_landed_records(spark, data_dir, NEWS_HISTORY).select(
        "path", *unnest.ARTICLE_FIELDS
    )


def index_constituents_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index snapshot's constituents with its index value, 24-hour change and timestamp."""
    snapshots = normalize.parse_times(read_table(spark, data_dir, "index_snapshots"))
    return unnest.daily_constituents(snapshots, ["fetch_id", "place"])


def index_constituents_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's constituents from the valid index history files, in the lake format."""
    history_records = _read_landed_records(spark, data_dir, INDEX_HISTORY)
    return unnest.history_constituents(normalize.parse_times(history_records), ["path"])


def index_constituents_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recoverable index history, including records from files that the strict load rejects."""
    return unnest.explode_constituents_lenient(
        _read_landed_files(spark, data_dir, INDEX_HISTORY)
    )


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per fetched article and topic."""
    return unnest.explode_topics(read_table(spark, data_dir, "news_articles"))


def news_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per fetched article and ticker entry."""
    return unnest.explode_tickers(read_table(spark, data_dir, "news_articles"))


def news_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all fetched articles into topic and ticker rows, cast to the warehouse types."""
    return marts.news(
        unnest.news_rows(
            normalize.parse_times(read_table(spark, data_dir, "news_articles"))
        )
    )


def mart_fear_greed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested Fear & Greed readings in the warehouse schema."""
    return marts.fear_greed(epoch_to_update_time(spark, data_dir))


def mart_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all polled index snapshots in the warehouse schema."""
    return marts.index_constituents(index_constituents_daily(spark, data_dir))


def mart_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested category records in the warehouse schema."""
    return marts.categories(parse_time_columns(spark, data_dir))


def mart_coin_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ingested coin records in the warehouse schema."""
    return marts.coin_metadata(
        normalize.parse_times(read_table(spark, data_dir, "coin_records"))
    )


def mart_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed news, daily and historical, in the warehouse schema."""
    files = landing.filter_feed_files(read_table(spark, data_dir, "raw_files")).filter(
        "feed = 'news'"
    )
    return marts.news(
        unnest.news_rows(
            normalize.parse_times(
                _parse_records(repartition_if_needed(files, "path"), NEWS)
            )
        )
    )


def mart_etf_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed ETF totals from every download in the warehouse schema."""
    return marts.etf_totals(_read_landed_records(spark, data_dir, ETF))


def history_plus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and live Fear & Greed readings, flagging the dates present in both."""
    return marts.union_history_and_daily(
        read_table(spark, data_dir, "fear_greed_readings")
    )


def epoch_to_update_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Fear & Greed readings with ``update_time`` parsed from epoch seconds or a timestamp string."""
    return normalize.merge_epoch_column(
        read_table(spark, data_dir, "fear_greed_readings"), "epoch_seconds"
    )


def parse_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category records with their timestamp strings parsed."""
    return normalize.parse_times(read_table(spark, data_dir, "category_records"))


def nanos_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert epoch nanoseconds in the lake's index rows to microsecond-precision timestamps."""
    return normalize.convert_nanos(read_table(spark, data_dir, "index_lake"))


def floor_times_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor timestamps in the lake's index rows to milliseconds, matching the precision of new loads."""
    return normalize.floor_times(nanos_to_timestamp(spark, data_dir))


def join_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin record's three tag arrays as deduplicated, comma-separated strings."""
    coins = marts.join_tag_lists(read_table(spark, data_dir, "coin_records"))
    return coins.select("fetch_id", "item_no", "id", *marts.TAG_LISTS)


def accounting_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ETF flow page cell both as raw text and with parenthesized amounts converted to negatives."""
    cells = flows.table_cells(
        flows.table_rows(
            repartition_if_needed(
                read_table(spark, data_dir, "etf_flow_pages"), "page_id"
            )
        )
    )
    return cells.withColumn("signed_text", signed_amount(F.col("cell_text")))


def previous_day_slice(
    spark: SparkSession, data_dir: str, run_date: date = selection.LAST_RUN_DATE
) -> DataFrame:
    """Return the articles published on the day before ``run_date``."""
    articles = read_table(spark, data_dir, "news_articles")
    return selection.filter_previous_day(articles, run_date).select(
        *_ARTICLE_LISTING_COLUMNS
    )


def history_range_slice(
    spark: SparkSession,
    data_dir: str,
    run_date: date = selection.LAST_RUN_DATE,
    news_start: datetime = selection.NEWS_HISTORY_START,
) -> DataFrame:
    """Return the index snapshots and articles in the backfill range ending at ``run_date``."""
    snapshots, articles = read_tables(
        spark, data_dir, "index_snapshots", "news_articles"
    )
    return selection.backfill_range(
        snapshots, articles, as_utc(run_date), news_start=news_start
    )


def ticker_watchlist_filter(
    spark: SparkSession, data_dir: str, watchlist: Sequence[str] = selection.WATCHLIST
) -> DataFrame:
    """Return the articles that mention every ticker in ``watchlist``."""
    matched_articles = selection.filter_by_all_tickers(
        read_table(spark, data_dir, "news_articles"), watchlist
    )
    return normalize.parse_times(matched_articles).select(*_ARTICLE_LISTING_COLUMNS)


def coin_universe_filter(
    spark: SparkSession,
    data_dir: str,
    first_id: int = selection.FIRST_COIN_ID,
    last_id: int = selection.LAST_COIN_ID,
) -> DataFrame:
    """Return the metadata records for the tracked coins."""
    records = read_table(spark, data_dir, "coin_records")
    tracked_coins = normalize.parse_times(
        selection.filter_coin_universe(records, first_id, last_id)
    )
    return tracked_coins.select(
        "fetch_id",
        "item_no",
        "fetched_at",
        "id",
        "name",
        "symbol",
        "category",
        "slug",
        "date_added",
    )


def newest_n_records(
    spark: SparkSession, data_dir: str, start: int = 1, limit: int = 500
) -> DataFrame:
    """Return a page of deduplicated Fear & Greed readings, latest first."""
    valid_readings = get_valid_readings(
        read_table(spark, data_dir, "fear_greed_readings")
    )
    deduplicated = get_latest_per_key(
        valid_readings, ["time"], ["value", "value_classification"]
    )
    readings = deduplicated.selectExpr(
        "value", "value_classification", "time AS update_time"
    )
    return selection.page(readings, [F.desc("update_time")], start, limit)
