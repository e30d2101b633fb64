"""Build the six warehouse tables, each a projection of its feed's lake rows.

Dashboards depend on the column names, order and types. Values that can't be cast to the column type
become null; no rows are dropped. ``keep`` lists additional pass-through columns to append.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.functions.numbers import parse_number
from coinweir.functions.text import join_distinct
from coinweir.functions.times import utc_day
from coinweir.operators.joins import lookup_join
from coinweir.operators.normalize import merge_epoch_column
from coinweir.operators.unnest import ARTICLE_FIELDS
from coinweir.schemas import TAG_LIST_NAMES
from coinweir.workspace import checkpoint

TAG_LISTS = ("tags", "tag_names", "tag_groups")


def fear_greed(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per fear-and-greed reading. The label comes from the feed and is never recomputed."""
    return rows.select(
        F.col("value").try_cast("int"), "value_classification", "update_time", *keep
    )


def index_constituents(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per index snapshot and coin. The 24-hour change is only available in the lake."""
    return rows.selectExpr(
        "id AS coin_id",
        "name AS coin_name",
        "symbol",
        "weight",
        "url",
        "index_value",
        "last_update",
        *keep,
    )


def categories(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per coin category and load."""
    return rows.select(
        "id",
        "name",
        "title",
        "description",
        "num_tokens",
        "avg_price_change",
        "market_cap",
        "volume",
        "last_updated",
        "market_cap_change",
        "volume_change",
        *keep,
    )


def join_tag_lists(rows: DataFrame) -> DataFrame:
    """Concatenate the distinct values of each tag array separately, so positions no longer align across the three."""
    renamed = rows.withColumnsRenamed(TAG_LIST_NAMES)
    return renamed.withColumns({name: join_distinct(F.col(name)) for name in TAG_LISTS})


def coin_metadata(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per coin and load. Links, platforms and addresses are only available in the lake."""
    return join_tag_lists(rows).select(
        F.col("id").try_cast("int"),
        "name",
        "symbol",
        "category",
        "description",
        "slug",
        "logo",
        "subreddit",
        "notice",
        *TAG_LISTS,
        "date_added",
        *keep,
    )


def news(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per article and topic or ticker. Ticker scores become numeric; topic relevance stays a string."""
    return rows.select(
        *ARTICLE_FIELDS,
        "type",
        "topic",
        "topic_relevance_score",
        "ticker",
        parse_number(F.col("ticker_sentiment_score")).alias("ticker_sentiment_score"),
        "ticker_sentiment_label",
        *keep,
    )


def etf_totals(rows: DataFrame, *keep: str) -> DataFrame:
    """Return one row per trading day, using the provider's column names. The date stays a string."""
    return rows.select(
        "date",
        "totalNetInflow",
        "totalValueTraded",
        "totalNetAssets",
        "cumNetInflow",
        *keep,
    )


def union_history_and_daily(readings: DataFrame) -> DataFrame:
    """Combine historical and daily fear-and-greed readings, flagging the days covered by both.

    A chart that sums both origins would double-count those days. The lookup of flags has at most one row
    per calendar day, so the readings themselves aren't shuffled.
    """
    origin = F.when(F.isnotnull("epoch_seconds"), "history").otherwise("daily")
    timestamped = merge_epoch_column(
        readings.withColumn("origin", origin), "epoch_seconds"
    )
    rows = timestamped.withColumn("day", utc_day(F.col("update_time")))
    is_history = F.col("origin") == "history"
    overlap_flags = rows.groupBy("day").agg(
        (F.bool_or(is_history) & F.bool_or(~is_history)).alias("day_in_both")
    )
    return lookup_join(rows, checkpoint(overlap_flags), ["day"], "left").select(
        F.col("value").try_cast("int"),
        "value_classification",
        "update_time",
        "origin",
        F.coalesce("day_in_both", F.lit(False)).alias("day_in_both"),
    )
