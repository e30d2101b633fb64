"""Queries that run the source readers on the collected tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from coinweir.operators.documents import inspect_selected
from coinweir.operators.envelopes import describe_envelopes
from coinweir.operators.evaluation import repartition_if_needed
from coinweir.sources import flows, landing
from coinweir.sources.tables import read_table
from coinweir.workspace import checkpoint


def json_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the envelope of each landed JSON document: its payload location and the provider's status."""
    return describe_envelopes(
        repartition_if_needed(
            landing.filter_json_files(read_table(spark, data_dir, "raw_files")), "path"
        )
    )


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed JSON files with their name, size and recency rank."""
    return landing.catalog(
        landing.filter_json_files(read_table(spark, data_dir, "raw_files"))
    )


def latest_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily load: report the file it would select for each feed and summarize its contents."""
    files_df = landing.filter_daily_files(read_table(spark, data_dir, "raw_files"))
    return inspect_selected(files_df, checkpoint(landing.get_latest_files(files_df)))


def latest_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill: report the file it would select for each feed and summarize its contents."""
    files_df = landing.filter_history_files(read_table(spark, data_dir, "raw_files"))
    return inspect_selected(files_df, checkpoint(landing.get_latest_files(files_df)))


def etf_flows_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dated lines of the ETF flow files into typed rows."""
    lines_df = flows.flow_lines(
        repartition_if_needed(read_table(spark, data_dir, "etf_flow_files"), "file_id")
    )
    return flows.with_amounts(lines_df).select("file_id", "Date", *flows.AMOUNT_COLUMNS)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of the flow table in each saved web page, with their visible text."""
    return flows.table_cells(
        flows.table_rows(
            repartition_if_needed(
                read_table(spark, data_dir, "etf_flow_pages"), "page_id"
            )
        )
    )
