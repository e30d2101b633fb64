"""Analytics queries over the collected tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from coinweir.analytics import coins, etf, index, market, mood, network, news, sketches
from coinweir.schemas import INDEX_WEIGHTS
from coinweir.sinks.warehouse import FolderWarehouse, refresh_table
from coinweir.sources.tables import read_table, read_tables
from coinweir.workspace import new_scratch_path


def index_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars for the index."""
    return index.compute_daily_bars(read_table(spark, data_dir, "index_snapshots"))


def index_risk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index's daily return, 30-day volatility and drawdown."""
    return index.compute_risk_series(read_table(spark, data_dir, "index_snapshots"))


def index_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coins that entered or left the index each day."""
    return index.find_membership_changes(
        read_table(spark, data_dir, "index_snapshots", INDEX_WEIGHTS)
    )


def index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight concentration metrics for each index snapshot."""
    return index.compute_concentration(read_table(spark, data_dir, "index_snapshots"))


def coin_monthly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's index weight and rank per month."""
    return index.compute_monthly_weights(read_table(spark, data_dir, "index_snapshots"))


def index_move_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the daily index return to its constituent coins."""
    return index.compute_return_attribution(
        read_table(spark, data_dir, "index_snapshots", f"{INDEX_WEIGHTS}, value double")
    )


def index_tag_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate index weight by coin tag, using point-in-time tags."""
    return index.compute_tag_exposure(
        *read_tables(spark, data_dir, "index_lake", "coin_records")
    )


def fear_greed_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily Fear & Greed series with a 7-day moving average."""
    return mood.compute_daily_trend(read_table(spark, data_dir, "fear_greed_readings"))


def fear_greed_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days in the same Fear & Greed band."""
    return mood.find_regimes(read_table(spark, data_dir, "fear_greed_readings"))


def fear_greed_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 30-day forward index returns per Fear & Greed band."""
    return mood.compute_forward_returns(
        *read_tables(spark, data_dir, "fear_greed_readings", "index_snapshots")
    )


def etf_totals_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions to daily ETF inflows."""
    return etf.find_inflow_revisions(read_table(spark, data_dir, "etf_totals"))


def etf_cumulative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between cumulative and daily inflows within each response."""
    return etf.find_cumulative_mismatches(read_table(spark, data_dir, "etf_totals"))


def etf_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the per-fund flow files with the totals feed by trade date."""
    return etf.reconcile_flows(
        *read_tables(spark, data_dir, "etf_flow_files", "etf_totals")
    )


def etf_fund_flow_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's flows with running totals and streaks."""
    return etf.compute_fund_trends(read_table(spark, data_dir, "etf_flow_files"))


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news volume and sentiment per ticker and day."""
    return news.compute_daily_sentiment(read_table(spark, data_dir, "news_articles"))


def ticker_rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention with its ticker's news volume and sentiment over the preceding 24 hours."""
    return news.compute_rolling_sentiment(read_table(spark, data_dir, "news_articles"))


def topic_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's weekly coverage share and sentiment."""
    return news.aggregate_weekly_topics(read_table(spark, data_dir, "news_articles"))


def source_sentiment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's sentiment bias relative to its peers."""
    return news.compute_source_bias(read_table(spark, data_dir, "news_articles"))


def news_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily mention counts per ticker."""
    return news.detect_mention_spikes(read_table(spark, data_dir, "news_articles"))


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-mention counts and lift for ticker pairs."""
    return network.compute_co_mentions(read_table(spark, data_dir, "news_articles"))


def ticker_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tickers by PageRank on the co-mention graph."""
    return network.compute_ticker_pagerank(read_table(spark, data_dir, "news_articles"))


def coin_contract_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of coin, host chain and contract address."""
    return coins.extract_contract_addresses(read_table(spark, data_dir, "coin_records"))


def coin_platform_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each token's base chain through its host platforms."""
    return coins.resolve_platform_lineage(read_table(spark, data_dir, "coin_records"))


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coin IDs into assets by shared contract address."""
    return coins.build_identity_groups(read_table(spark, data_dir, "coin_records"))


def coin_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute news coverage and sentiment for every coin."""
    return coins.compute_news_coverage(
        *read_tables(spark, data_dir, "coin_records", "news_articles")
    )


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coin categories by market cap for each month."""
    return coins.category_leaderboard(read_table(spark, data_dir, "category_records"))


def market_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the daily dashboard table: index close, Fear & Greed, ETF inflow and news sentiment."""
    feed_dfs = read_tables(
        spark,
        data_dir,
        "index_snapshots",
        "fear_greed_readings",
        "etf_totals",
        "news_articles",
    )
    warehouse = FolderWarehouse(spark, new_scratch_path(spark, "warehouse"))
    return refresh_table(
        warehouse, "market_daily_overview", market.build_daily_overview(*feed_dfs)
    )


def news_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich articles with Fear & Greed and index values as of publication, and the index value 24 hours later."""
    return market.enrich_news_with_market_context(
        *read_tables(
            spark, data_dir, "news_articles", "fear_greed_readings", "index_snapshots"
        )
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between each ticker's news sentiment and index returns."""
    return market.compute_sentiment_correlation(
        *read_tables(spark, data_dir, "news_articles", "index_snapshots")
    )


def approx_ticker_reach(
    spark: SparkSession, data_dir: str, summary_folder: str | None = None
) -> DataFrame:
    """Estimate distinct article and publisher counts per ticker and month from stored sketches."""
    sketch_folder = summary_folder or new_scratch_path(spark, "reach-summaries")
    sketches.append_reach_sketches(
        read_table(spark, data_dir, "news_articles"), sketch_folder
    )
    return sketches.estimate_reach(spark, sketch_folder)


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentiment score and fetch delay quantiles per publisher."""
    return sketches.estimate_source_quantiles(
        read_table(spark, data_dir, "news_articles")
    )


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with at least 0.5% of all mentions and estimate their counts."""
    return sketches.find_frequent_tickers(read_table(spark, data_dir, "news_articles"))
