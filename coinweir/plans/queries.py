"""Entry points that run the jobs on the collected tables in ``data_dir``.

Each call writes to a new lake and warehouse in the shared scratch folder, and returns its report or
reads back the output table. The CLI runs the same jobs against persistent locations.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coinweir.operators.evaluation import repartition_if_needed
from coinweir.operators.selection import LAST_BATCH_START, split_by_fetch_time
from coinweir.plans import collect, feeds, loads, publish, upkeep
from coinweir.plans.upserts import ArticleStore, CoinDimension
from coinweir.sinks.lake import Lake
from coinweir.sinks.warehouse import FolderWarehouse, Warehouse, refresh_table
from coinweir.sources.landing import filter_feed_files
from coinweir.sources.tables import read_table, read_tables
from coinweir.workspace import new_scratch_path


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return FolderWarehouse(spark, new_scratch_path(spark, "warehouse"))


def _load_all(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    warehouse = _new_warehouse(spark)
    loads.load_all(
        read_table(spark, data_dir, "raw_files"), feed, _new_lake(spark), warehouse
    )
    return warehouse.read(feed.table, feed.table_schema(spark))


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's latest daily file into the lake and the warehouse."""
    return loads.run_daily(
        read_table(spark, data_dir, "raw_files"),
        _new_lake(spark),
        _new_warehouse(spark),
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake, CSV exports and warehouse from the latest file of each of the three history feeds."""
    return loads.run_backfill(
        read_table(spark, data_dir, "raw_files"),
        _new_lake(spark),
        _new_warehouse(spark),
    )


def fear_greed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily Fear & Greed files and return the table. A file may contain one reading or a list."""
    return _load_all(spark, data_dir, feeds.FEAR_GREED)


def index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily index files and return the table."""
    return _load_all(spark, data_dir, feeds.INDEX)


def categories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily category files and return the table."""
    return _load_all(spark, data_dir, feeds.CATEGORIES)


def coin_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily coin metadata files and return the table."""
    return _load_all(spark, data_dir, feeds.COINS)


def news_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily news files and return the table."""
    return _load_all(spark, data_dir, feeds.NEWS)


def etf_totals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ETF files and return the totals table, which contains only the latest full history."""
    return _load_all(spark, data_dir, feeds.ETF)


def fear_greed_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all Fear & Greed history files and return the table."""
    return _load_all(spark, data_dir, feeds.FEAR_GREED_HISTORY)


def index_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all index history files and return the table."""
    return _load_all(spark, data_dir, feeds.INDEX_HISTORY)


def news_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all news history files and return the table."""
    return _load_all(spark, data_dir, feeds.NEWS_HISTORY)


def collected_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six per-feed tables from the landed files and report their sizes."""
    tables_dir = new_scratch_path(spark, "tables")
    collect.collect_feeds(
        repartition_if_needed(
            filter_feed_files(read_table(spark, data_dir, "raw_files")), "path"
        ),
        tables_dir,
    )
    return collect.table_sizes(spark, tables_dir)


def lake_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest daily index snapshot from the lake, converting nanoseconds to timestamps."""
    catalog, rows = read_tables(spark, data_dir, "lake_files", "index_lake")
    return publish.get_snapshot_rows(
        rows, publish.get_latest_snapshot_name(catalog, feeds.INDEX)
    )


def lake_snapshot_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the lake's latest daily snapshot to the index table and return the table."""
    warehouse = warehouse or _new_warehouse(spark)
    publish.publish_latest(
        *read_tables(spark, data_dir, "lake_files", "index_lake"),
        feeds.INDEX,
        warehouse
    )
    return warehouse.read(feeds.INDEX.table, feeds.INDEX.table_schema(spark))


def warehouse_rebuild_from_lake(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the index table from all lake snapshots and return it."""
    warehouse = warehouse or _new_warehouse(spark)
    publish.rebuild_table(
        [read_table(spark, data_dir, "index_lake")], feeds.INDEX, warehouse
    )
    return warehouse.read(feeds.INDEX.table, feeds.INDEX.table_schema(spark))


def news_article_upsert(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: date = LAST_BATCH_START,
    table_folder: str | None = None,
) -> DataFrame:
    """Upsert the news in two batches and return the current row for each article."""
    store = ArticleStore(spark, table_folder or new_scratch_path(spark, "articles"))
    for batch in split_by_fetch_time(
        read_table(spark, data_dir, "news_articles"), second_batch_start
    ):
        store.merge(batch)
    return store.read()


def coin_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: date = LAST_BATCH_START,
    table_folder: str | None = None,
) -> DataFrame:
    """Upsert the coins in two batches and return each coin's current row with the second batch's merge action."""
    dimension = CoinDimension(spark, table_folder or new_scratch_path(spark, "coins"))
    for batch in split_by_fetch_time(
        read_table(spark, data_dir, "coin_records"), second_batch_start
    ):
        dimension.merge(batch)
    return dimension.read()


def coin_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 table of coin metadata versions and their validity periods."""
    versions = upkeep.build_coin_versions(read_table(spark, data_dir, "coin_records"))
    return refresh_table(_new_warehouse(spark), "coin_metadata_history", versions)


def index_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the index to one row per timestamp and coin."""
    return upkeep.compact_index(
        read_table(spark, data_dir, "index_lake"), _new_warehouse(spark)
    )
