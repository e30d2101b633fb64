"""Run the streaming jobs on the source tables in ``data_dir`` until all available data is processed.

Each call uses a new scratch directory. To resume a job, construct it with a persistent directory.
"""

from pyspark.sql import DataFrame, SparkSession

from coinweir.sinks.lake import Lake
from coinweir.sinks.warehouse import FolderWarehouse
from coinweir.sources.tables import stream_table
from coinweir.streaming.ingest import IncrementalIngest
from coinweir.streaming.market import IndexMoodJoin, LatestCoinWeights, MoodAlerts
from coinweir.streaming.news import HourlySentiment, NewsBursts, NewsDeduplication
from coinweir.workspace import new_scratch_path


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file once and return its load status."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    warehouse = FolderWarehouse(spark, new_scratch_path(spark, "warehouse"))
    job = IncrementalIngest(lake, warehouse)
    return job.run(stream_table(spark, data_dir, "raw_files"))


def stream_news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by URL across overlapping news pages."""
    job = NewsDeduplication(spark, new_scratch_path(spark, "news-dedup"))
    return job.run(stream_table(spark, data_dir, "news_articles"))


def stream_ticker_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly mention counts and scores per ticker, excluding articles fetched over two days late."""
    job = HourlySentiment(spark, new_scratch_path(spark, "hourly-sentiment"))
    return job.run(stream_table(spark, data_dir, "news_articles"))


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of three or more articles per ticker with no gap longer than an hour."""
    job = NewsBursts(spark, new_scratch_path(spark, "news-bursts"))
    return job.run(stream_table(spark, data_dir, "news_articles"))


def stream_fear_greed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each Fear & Greed band change, corrected for late readings."""
    job = MoodAlerts(spark, new_scratch_path(spark, "mood-alerts"))
    return job.run(stream_table(spark, data_dir, "fear_greed_readings"))


def stream_latest_coin_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest index weight and whether it is still a constituent."""
    job = LatestCoinWeights(spark, new_scratch_path(spark, "coin-weights"))
    return job.run(stream_table(spark, data_dir, "index_snapshots"))


def stream_index_mood_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each index snapshot to the Fear & Greed readings from the preceding hour."""
    job = IndexMoodJoin(spark, new_scratch_path(spark, "index-mood"))
    return job.run(
        *(
            stream_table(spark, data_dir, name)
            for name in ("index_snapshots", "fear_greed_readings")
        )
    )
