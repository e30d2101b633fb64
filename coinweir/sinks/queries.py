"""Sink queries over the collected tables in ``data_dir``.

Each writer outputs to a new shared scratch folder and returns the data read back from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coinweir.operators import marts
from coinweir.operators.documents import with_payload_counts
from coinweir.operators.evaluation import repartition_if_needed
from coinweir.operators.normalize import merge_epoch_column, parse_times
from coinweir.operators.selection import LAST_BATCH_START, split_by_fetch_time
from coinweir.operators.unnest import news_rows
from coinweir.sinks import archive, exports, lake
from coinweir.sinks.warehouse import FolderWarehouse, Warehouse
from coinweir.sources import flows
from coinweir.sources.landing import filter_daily_files
from coinweir.sources.tables import read_table
from coinweir.workspace import checkpoint, new_scratch_path


def newest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently written lake snapshot for each feed and folder."""
    return lake.get_latest_snapshots(read_table(spark, data_dir, "lake_files"))


def json_archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest valid payload per feed and day, and return the archived record and row counts."""
    root = new_scratch_path(spark, "archive")
    archive.write_archive(
        repartition_if_needed(
            filter_daily_files(read_table(spark, data_dir, "raw_files")), "path"
        ),
        root,
    )
    archived_df = with_payload_counts(archive.read_archive(spark, root))
    return archived_df.select(
        "feed", "snapshot_date", "path", "record_count", "flat_row_count"
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flattened news rows as CSV without parsing their values."""
    news_df = news_rows(read_table(spark, data_dir, "news_articles"))
    folder = new_scratch_path(spark, "news-csv")
    exports.write_csv(news_df, folder)
    return exports.read_csv(spark, folder, news_df.schema)


def csv_export_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Fear & Greed readings as fully quoted CSV with parsed timestamps, and return the records as text."""
    readings_df = merge_epoch_column(
        read_table(spark, data_dir, "fear_greed_readings"), "epoch_seconds"
    )
    folder = new_scratch_path(spark, "fear-greed-csv")
    exports.write_quoted_csv(
        readings_df.select("update_time", "value", "value_classification"), folder
    )
    return exports.read_quoted_records(spark, folder)


def etf_flow_pages_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ETF flow tables from saved web pages as CSV with signed amounts, and return their cells."""
    pages_df = repartition_if_needed(
        read_table(spark, data_dir, "etf_flow_pages"), "page_id"
    )
    flows_df = checkpoint(flows.with_signed_amounts(flows.table_rows(pages_df)))
    exports.write_ragged_csv(flows_df, new_scratch_path(spark, "flow-csv"))
    return flows.table_cells(flows_df)


def warehouse_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    second_batch_from: date = LAST_BATCH_START,
) -> DataFrame:
    """Append coin metadata in two batches to ``warehouse``, a SQL database or by default a new folder."""
    warehouse = warehouse or FolderWarehouse(
        spark, new_scratch_path(spark, "warehouse")
    )
    records_df = parse_times(read_table(spark, data_dir, "coin_records"))
    for prefix, batch_df in zip(
        ("before", "from"), split_by_fetch_time(records_df, second_batch_from)
    ):
        warehouse.append(
            "coin_metadata",
            marts.coin_metadata(batch_df),
            f"{prefix}-{second_batch_from}",
        )
    return warehouse.read("coin_metadata", marts.coin_metadata(records_df).schema)
