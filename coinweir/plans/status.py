"""Report warehouse freshness and the backlog of files in the landing area."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.folders import create_empty_df
from coinweir.plans.feeds import DAILY_FEEDS, find_feed
from coinweir.plans.loads import get_completed_files
from coinweir.quality.files import filter_files_with_data
from coinweir.sinks.lake import Lake
from coinweir.sinks.warehouse import Warehouse
from coinweir.sources import landing
from coinweir.workspace import checkpoint


def find_pending_files(files: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return landed files with rows still to be published. Already processed files aren't read."""
    files = landing.with_file_id(landing.filter_feed_files(files))
    feeds = (
        find_feed(name, folder)
        for name in landing.FEED_NAMES
        for folder in landing.FOLDER_NAMES
    )
    logs = (
        log.select("file_id", "status")
        for feed in feeds
        if (log := get_completed_files(feed, lake, warehouse)) is not None
    )
    completed = reduce(
        DataFrame.union,
        logs,
        create_empty_df(lake.spark, "file_id string, status string"),
    )
    listing = checkpoint(
        files.select(*landing.FILE_ORDER_COLUMNS, "file_id").join(
            completed.hint("merge"), "file_id", "left"
        )
    )
    return filter_files_with_data(
        landing.filter_by_listing(files, listing, F.isnull("status"))
    )


def warehouse_status(files: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return each feed's ``table_rows`` and ``last_time``, read from the warehouse, and its ``files_pending`` count."""
    pending_counts = (
        find_pending_files(files, lake, warehouse)
        .groupBy("feed")
        .agg(F.count("*").alias("files_pending"))
    )
    table_stats = (
        warehouse.read(feed.table, feed.table_schema(lake.spark)).select(
            F.lit(feed.name).alias("feed"),
            F.count("*").alias("table_rows"),
            F.max(feed.time()).alias("last_time"),
        )
        for feed in DAILY_FEEDS
    )
    return (
        reduce(DataFrame.union, table_stats)
        .join(pending_counts, "feed", "left")
        .fillna(0, "files_pending")
    )
