"""Data quality queries over the collected tables in ``data_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir.functions.times import parse_iso_date, parse_time, utc_midnight
from coinweir.operators.evaluation import repartition_if_needed
from coinweir.operators.normalize import parse_times
from coinweir.operators.selection import LAST_RUN_DATE, NEWS_HISTORY_START
from coinweir.operators.unnest import daily_constituents
from coinweir.quality import backfill, files, records
from coinweir.schemas import INDEX_WEIGHTS
from coinweir.sinks.lake import Lake
from coinweir.sources.landing import filter_daily_files, filter_feed_files
from coinweir.sources.tables import read_table, read_tables
from coinweir.workspace import new_scratch_path

_FEED_TABLE_NAMES = {
    "news": "news_articles",
    "fear_greed": "fear_greed_readings",
    "coins": "coin_records",
    "categories": "category_records",
    "etf": "etf_totals",
}

_TIME_COLUMN_TABLES = {
    "last_update": "index_snapshots",
    "last_updated": "category_records",
    "update_time": "fear_greed_readings",
    "date_added": "coin_records",
    "time_published": "news_articles",
}


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        filter_feed_files(read_table(spark, data_dir, "raw_files")), "path"
    )


def payload_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file and copy rejected files to quarantine."""
    return files.validate_files(
        _read_landed_files(spark, data_dir),
        Lake(spark, new_scratch_path(spark, "lake")),
    )


def skip_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files that are valid and produce at least one flattened row."""
    return files.filter_files_with_data(_read_landed_files(spark, data_dir)).select(
        "path", "feed", "folder", "record_count", "flat_row_count"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in each feed's records, with first/last seen times."""
    return files.report_schema_drift(_read_landed_files(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with no valid file for each feed."""
    return files.feed_gaps(filter_daily_files(_read_landed_files(spark, data_dir)))


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files whose data is missing or stale in the lake."""
    return files.find_unloaded_files(
        _read_landed_files(spark, data_dir), read_table(spark, data_dir, "lake_files")
    )


def daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows written, files missed and warehouse table row counts for each daily run."""
    return files.build_run_ledger(
        filter_daily_files(_read_landed_files(spark, data_dir))
    )


def missing_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index constituents with a null name or symbol."""
    key_columns = ["fetch_id", "place"]
    constituents_df = daily_constituents(
        parse_times(read_table(spark, data_dir, "index_snapshots")), key_columns
    )
    return records.find_missing_name_or_symbol(constituents_df, key_columns)


def index_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each index snapshot's weights are complete."""
    return records.check_index_weights(
        read_table(spark, data_dir, "index_snapshots", INDEX_WEIGHTS)
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct items and populated columns in each batch received from five feeds."""
    return records.profile_batches(
        {
            feed: read_table(spark, data_dir, table)
            for feed, table in _FEED_TABLE_NAMES.items()
        }
    )


def time_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the five timestamp columns and count unparseable values."""
    return records.profile_time_formats(
        {
            column_name: read_table(spark, data_dir, table)
            for column_name, table in _TIME_COLUMN_TABLES.items()
        }
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data age at fetch time per live feed and day, to detect providers serving stale responses.

    A news or ETF totals response counts once, using its latest article or the end of its latest trading day.
    Coin metadata is excluded because it has no event timestamp.
    """
    index_df, fear_greed_df, categories_df, news_df, etf_totals_df = read_tables(
        spark,
        data_dir,
        "index_snapshots",
        "fear_greed_readings",
        "category_records",
        "news_articles",
        "etf_totals",
    )
    return records.check_freshness(
        {
            "index": index_df.withColumn("time", parse_time(F.col("last_update"))),
            "fear_greed": fear_greed_df.withColumn(
                "time", parse_time(F.col("update_time"))
            ),
            "categories": categories_df.withColumn(
                "time", parse_time(F.col("last_updated"))
            ),
            "news": records.get_latest_time_per_response(
                news_df, parse_time(F.col("time_published"))
            ),
            "etf": records.get_latest_time_per_response(
                etf_totals_df,
                utc_midnight(F.date_add(parse_iso_date(F.col("trade_date")), 1)),
            ),
        }
    )


def news_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the provider's sentiment labels agree with their scores."""
    return records.check_label_agreement(read_table(spark, data_dir, "news_articles"))


def backfill_progress(
    spark: SparkSession, data_dir: str, start: datetime = NEWS_HISTORY_START
) -> DataFrame:
    """Report each news page's backfill progress toward ``start`` and the timestamp to resume from."""
    return backfill.news_progress(read_table(spark, data_dir, "news_articles"), start)


def backfill_window_coverage(
    spark: SparkSession, data_dir: str, run_date: date = LAST_RUN_DATE
) -> DataFrame:
    """Report index history coverage for each request window in the year before ``run_date``."""
    return backfill.window_coverage(
        read_table(spark, data_dir, "index_snapshots", INDEX_WEIGHTS), run_date
    )
