"""Ingest landed files into the collected tables used by quality checks, analytics and streaming jobs.

Unlike the warehouse, these tables retain every field of every response, along with its arrival time.
They also compact millions of small files into a few large ones.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir import schemas
from coinweir.concurrency import run_concurrently
from coinweir.folders import read_folder, require_replaceable
from coinweir.operators.documents import with_typed_records
from coinweir.operators.unnest import explode_with_position
from coinweir.plans.feeds import INDEX
from coinweir.sinks.lake import (
    Lake,
    with_per_file_snapshot_names,
    select_latest_complete_files,
)
from coinweir.sources import flows
from coinweir.sources.landing import FILE_ORDER_COLUMNS, FOLDER_NAMES, filter_by_listing
from coinweir.sources.tables import read_table
from coinweir.workspace import checkpoint, stage


def _as_snapshots(records: DataFrame) -> DataFrame:
    """Convert index records to snapshots, giving each day in a history page its own ``fetch_id``."""
    snapshot_time = F.when(F.col("folder") == "daily", F.col("last_update")).otherwise(
        F.col("update_time")
    )
    return records.withColumns(
        {"fetch_id": F.xxhash64("fetch_id", "item_no"), "last_update": snapshot_time}
    )


def _make_column_renamer(renames: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    return lambda records: records.withColumnsRenamed(renames)


_ETF_COLUMN_RENAMES = {
    "date": "trade_date",
    "totalNetInflow": "total_net_inflow",
    "totalValueTraded": "total_value_traded",
    "totalNetAssets": "total_net_assets",
    "cumNetInflow": "cum_net_inflow",
}

# Table name -> (feed name, record schema, transform from records to table rows).
FEED_TABLES = {
    "fear_greed_readings": (
        "fear_greed",
        schemas.FEAR_GREED_RECORD,
        _make_column_renamer({"timestamp": "epoch_seconds"}),
    ),
    "index_snapshots": (
        "index",
        f"{schemas.INDEX_RECORD}, update_time string",
        _as_snapshots,
    ),
    "category_records": (
        "categories",
        schemas.CATEGORY_RECORD,
        _make_column_renamer({}),
    ),
    "coin_records": (
        "coins",
        schemas.COIN_RECORD,
        _make_column_renamer(schemas.TAG_LIST_NAMES),
    ),
    "news_articles": ("news", schemas.NEWS_RECORD, _make_column_renamer({})),
    "etf_totals": (
        "etf",
        schemas.ETF_RECORD,
        _make_column_renamer(_ETF_COLUMN_RENAMES),
    ),
}


def _append_new_records(arrivals: DataFrame, data_dir: str, table: str) -> None:
    feed, record_schema, transform = FEED_TABLES[table]
    documents = with_typed_records(
        arrivals.filter(F.col("feed") == feed), record_schema, feed
    )
    records = explode_with_position(documents, "records").selectExpr(
        "xxhash64(path, modified_at) AS fetch_id",
        "place AS item_no",
        "modified_at AS fetched_at",
        "folder",
        "item.*",
    )
    existing_rows = read_folder(
        arrivals.sparkSession, f"{data_dir}/{table}.parquet", schemas.TABLES[table]
    )
    new_rows = transform(records).join(
        existing_rows.select("fetch_id").distinct(), "fetch_id", "left_anti"
    )
    new_rows.select(*existing_rows.columns).write.mode("append").parquet(
        f"{data_dir}/{table}.parquet"
    )


def collect_feeds(files: DataFrame, data_dir: str) -> None:
    """Append new and modified ``files`` to ``raw_files``, and their records to the feed tables.

    Retries are idempotent: ``raw_files`` is written last, so an interrupted run's files are
    reprocessed, and each feed table skips the responses it already contains.
    """
    spark = files.sparkSession
    raw_files_path = f"{data_dir}/raw_files.parquet"
    known_files = read_folder(
        spark, raw_files_path, schemas.TABLES["raw_files"]
    ).select(*FILE_ORDER_COLUMNS, F.lit(True).alias("is_known"))
    listing = checkpoint(
        files.select(*FILE_ORDER_COLUMNS).join(
            known_files, list(FILE_ORDER_COLUMNS), "left"
        )
    )
    new_files = stage(
        filter_by_listing(files, listing, F.isnull("is_known")), "arrivals"
    )
    run_concurrently(
        spark,
        [
            partial(_append_new_records, new_files, data_dir, table)
            for table in FEED_TABLES
        ],
    )
    new_files.write.mode("append").parquet(raw_files_path)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last fetch times for each non-empty feed table."""
    fetch_times = (
        read_table(spark, data_dir, table).select(
            F.lit(feed).alias("feed"), "fetched_at"
        )
        for table, (feed, _, _) in FEED_TABLES.items()
    )
    return (
        reduce(DataFrame.unionByName, fetch_times)
        .groupBy("feed")
        .agg(
            F.count("*").alias("row_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _replace(df: DataFrame, data_dir: str, table: str) -> None:
    table_path = f"{data_dir}/{table}.parquet"
    require_replaceable(df.sparkSession, table_path)
    df.write.mode("overwrite").parquet(table_path)


def collect_lake(lake: Lake, data_dir: str) -> None:
    """Overwrite ``lake_files`` and ``index_lake`` with the current state of ``lake``."""
    index_dfs = (
        lake.read(INDEX.name, folder, INDEX.lake_schema(lake.spark))
        for folder in FOLDER_NAMES
    )
    daily, history = (
        with_per_file_snapshot_names(select_latest_complete_files(df))
        for df in index_dfs
    )
    epoch_nanos = F.try_multiply(F.unix_micros("last_update"), F.lit(1000))
    _replace(
        daily.unionByName(history).withColumn("last_update", epoch_nanos),
        data_dir,
        "index_lake",
    )
    _replace(lake.catalog(), data_dir, "lake_files")


def collect_flows(spark: SparkSession, download_dir: str, data_dir: str) -> None:
    """Overwrite ``etf_flow_files`` and ``etf_flow_pages`` with the CSV files and pages in ``download_dir``."""
    _replace(flows.read_flow_files(spark, download_dir), data_dir, "etf_flow_files")
    _replace(flows.read_flow_pages(spark, download_dir), data_dir, "etf_flow_pages")
