"""Coin and category analytics: contract addresses, platform lineage, duplicate listings, coverage and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweir.analytics.entities import articles, coins, explode_ticker_mentions
from coinweir.functions.numbers import finite
from coinweir.functions.text import ascii_lower
from coinweir.functions.times import parse_time, utc_month
from coinweir.operators.evaluation import with_non_null_column
from coinweir.operators.graph import connected_components, find_roots
from coinweir.operators.joins import salted_join, collect_salts, skew_join
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.normalize import parse_times
from coinweir.operators.series import scan_series, total_after
from coinweir.operators.unnest import explode_with_position
from coinweir.schemas import RECEIPT_ORDER
from coinweir.workspace import checkpoint, stage

TICKER_PREFIX = "CRYPTO:"


def extract_contract_addresses(coin_records: DataFrame) -> DataFrame:
    """Return each coin's current contract addresses and their platforms, which the warehouse table drops."""
    records = coin_records.withColumn("main_address", F.col("platform.token_address"))
    latest_coins = coins(records, "symbol", "main_address", "contract_address")
    return explode_with_position(latest_coins, "contract_address").selectExpr(
        "id AS coin_id",
        "place",
        "symbol",
        "item.contract_address AS address",
        "item.platform.name AS platform_name",
        "item.platform.coin.id AS platform_coin_id",
        "item.platform.coin.symbol AS platform_symbol",
        "coalesce(item.contract_address = main_address, false) AS is_primary",
    )


def resolve_platform_lineage(coin_records: DataFrame) -> DataFrame:
    """Resolve each coin's host platform and the base chain at the root of its lineage.

    ``status`` is ``resolved``, ``broken`` (an ancestor platform is unknown) or ``cycle``.
    """
    latest_coins = checkpoint(
        coins(coin_records.withColumn("host_text", F.col("platform.id")), "host_text")
    )
    hosts = latest_coins.selectExpr("CAST(id AS string) AS host_text", "id AS parent")
    nodes = stage(skew_join(latest_coins, hosts, ["host_text"], "left"), "hosted")
    roots = nodes.filter("parent IS NULL").selectExpr(
        "id AS root", "host_text IS NULL AS is_base"
    )
    lineage = skew_join(find_roots(nodes).join(nodes, "id"), roots, ["root"], "left")
    return lineage.selectExpr(
        "id AS coin_id",
        "parent AS host_id",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN is_base THEN 'resolved' ELSE 'broken' END AS status",
        "if(is_base, root, NULL) AS base_id",
        "if(is_base, CAST(depth AS int), NULL) AS depth",
    )


def build_identity_groups(coin_records: DataFrame) -> DataFrame:
    """Group coin ids that have ever shared a contract, directly or transitively.

    Each id is linked only to the contract's minimum id, so the edge count stays linear rather
    than quadratic when many coins share a placeholder address.
    """
    chain_addresses = F.arrays_zip(
        "contract_address.platform.coin.id", "contract_address.contract_address"
    )
    entries = coin_records.filter("id IS NOT NULL").select(
        "id", F.inline_outer(chain_addresses).alias("chain", "address")
    )
    listings = stage(
        entries.withColumn("address", ascii_lower(F.trim("address"))).distinct(),
        "listings",
    )
    contracts = listings.filter("chain IS NOT NULL AND address <> ''")
    min_ids = contracts.groupBy("chain", "address").agg(
        F.min("id").alias("least_id"), collect_salts("id")
    )
    edges = salted_join(contracts, min_ids, ["chain", "address"], "id").selectExpr(
        "id AS a", "least_id AS b"
    )
    components = connected_components(edges)
    group_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    coin_groups = (
        listings.select("id")
        .distinct()
        .join(components, "id", "left")
        .selectExpr("id AS coin_id", "coalesce(component, id) AS group_id")
    )
    return skew_join(coin_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def compute_news_coverage(coin_records: DataFrame, news: DataFrame) -> DataFrame:
    """Compute the mention count and mean sentiment per coin, including coins with no mentions.

    Tickers identify coins by symbol only. When coins share a symbol, mentions are attributed to
    the lowest id (the oldest listing) and ``shared_symbol`` flags the ambiguity.
    """
    latest_coins = checkpoint(coins(coin_records, "name", "symbol"))
    coverage = (
        explode_ticker_mentions(
            parse_times(articles(news, "time_published", "tickers", "scores"))
        )
        .filter(F.col("ticker").startswith(TICKER_PREFIX))
        .groupBy(F.substr("ticker", F.lit(len(TICKER_PREFIX) + 1)).alias("symbol"))
        .agg(
            F.count("*").alias("mention_count"),
            F.avg("score").alias("avg_score"),
            F.max("time_published").alias("last_mentioned"),
        )
    )
    symbols = latest_coins.groupBy("symbol").agg(
        F.min("id").alias("owner"),
        (F.count("*") > 1).alias("shared_symbol"),
        collect_salts("id"),
    )
    return salted_join(
        latest_coins, symbols.join(coverage, "symbol", "left"), ["symbol"], "id", "left"
    ).selectExpr(
        "id AS coin_id",
        "name",
        "symbol",
        "coalesce(shared_symbol, false) AS shared_symbol",
        "coalesce(if(id = owner, mention_count, NULL), 0) AS mention_count",
        "if(id = owner, avg_score, NULL) AS avg_score",
        "if(id = owner, last_mentioned, NULL) AS last_mentioned",
    )


def category_leaderboard(category_records: DataFrame) -> DataFrame:
    """Rank categories by their latest market cap in each month and compare with the previous month.

    Ranks are computed over range-partitioned distinct values, so no single task sorts a whole month.
    """
    valid_records = category_records.filter(
        F.isnotnull("id") & (finite(F.col("market_cap")) > 0)
    )
    with_time = with_non_null_column(
        valid_records, "time", parse_time(F.col("last_updated"))
    )
    with_month = with_time.withColumn("month", utc_month(F.col("time")))
    monthly = checkpoint(
        get_latest_per_key(
            with_month,
            ["month", "id"],
            ["name", "market_cap", "volume"],
            ["time", *RECEIPT_ORDER],
        )
    )
    cap_counts = monthly.groupBy("month", "market_cap").agg(
        F.count("*").alias("tied"), collect_salts("id")
    )
    cumulative_counts = scan_series(
        cap_counts, ["month"], ["market_cap"], larger=total_after(F.col("tied"))
    )
    ranks = cumulative_counts.withColumn("cap_rank", F.col("larger") + 1).drop(
        "tied", "larger"
    )
    ranked = salted_join(monthly, ranks, ["month", "market_cap"], "id")
    previous_month_window = (
        Window.partitionBy("id")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            "previous_rank": F.max("cap_rank").over(previous_month_window),
            "cap_growth": F.col("market_cap")
            / F.max("market_cap").over(previous_month_window)
            - 1,
        }
    )
