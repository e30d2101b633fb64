"""Flatten nested records into rows.

Null arrays and null elements produce no rows. There are no aggregations or shuffles, so every
function also supports streaming DataFrames. ``keep`` lists passthrough columns, which are output first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from coinweir import schemas
from coinweir.functions import json_values
from coinweir.functions.text import list_length
from coinweir.operators.documents import with_payload

# Article-level fields repeated on every exploded news row.
ARTICLE_FIELDS = (
    "title",
    "url",
    "time_published",
    "summary",
    "source",
    "overall_sentiment_score",
    "overall_sentiment_label",
)


def explode_records(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``records`` into one row per element, with the struct fields as columns."""
    return documents.select(*keep, F.inline("records"))


def explode_with_position(df: DataFrame, column: str) -> DataFrame:
    """Explode an array into ``item`` and its 1-based ``place``, dropping null elements without renumbering."""
    return (
        df.select("*", F.posexplode(column).alias("place", "item"))
        .filter("item IS NOT NULL")
        .withColumn("place", F.col("place") + 1)
        .drop(column)
    )


def daily_constituents(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per constituent, with its snapshot's index value, 24-hour change and timestamp.

    ``keep`` may include ``place``, the constituent's position in the array.
    """
    return explode_with_position(snapshots, "constituents").select(
        *keep,
        "item.*",
        F.col("value").alias("index_value"),
        F.col("value_24h_percentage_change").alias("percent_change_24h"),
        "last_update",
    )


def history_constituents(days: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per constituent of each history record. These records have no 24-hour change."""
    return explode_with_position(days, "constituents").select(
        *keep,
        "item.*",
        F.col("value").alias("index_value"),
        F.col("update_time").alias("last_update"),
    )


def explode_constituents_lenient(files: DataFrame) -> DataFrame:
    """Explode the constituents in index history files, skipping only records that aren't JSON objects.

    The strict load rejects the whole file in that case. Timestamps are left unparsed for manual review.
    """
    schema = ArrayType(DataType.fromDDL(schemas.INDEX_HISTORY_RECORD))
    records = json_values.cast_variant_numbers(
        F.col("payload").try_cast(json_values.with_variant_numbers(schema)), schema
    )
    return explode_with_position(
        with_payload(files).select(F.inline(records)), "constituents"
    ).selectExpr(
        "value",
        "item.id AS coin_id",
        "item.name AS coin_name",
        "item.symbol",
        "item.weight",
        "item.url",
        "update_time",
    )


def explode_topics(articles: DataFrame) -> DataFrame:
    """Return one row per article and topic."""
    return explode_with_position(articles, "topics").selectExpr(
        *ARTICLE_FIELDS,
        "'topic' AS type",
        "item.topic",
        "item.relevance_score AS topic_relevance_score",
    )


def explode_tickers(articles: DataFrame) -> DataFrame:
    """Return one row per article and ticker entry."""
    return explode_with_position(articles, "ticker_sentiment").selectExpr(
        *ARTICLE_FIELDS,
        "'ticker' AS type",
        "item.ticker",
        "item.ticker_sentiment_score",
        "item.ticker_sentiment_label",
    )


def news_rows(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode articles into topic and ticker rows, with nulls in the other row type's columns.

    Equivalent to the union of :func:`explode_topics` and :func:`explode_tickers`, but in a single scan:
    one ``posexplode`` spans both arrays, and each row looks up its element by position.
    """
    topics = F.col("topics")
    tickers = F.col("ticker_sentiment")
    position = F.col("place")
    row_types = F.concat(
        F.array_repeat(F.lit("topic"), list_length(topics)),
        F.array_repeat(F.lit("ticker"), list_length(tickers)),
    )
    return (
        articles.select("*", F.posexplode(row_types).alias("place", "type"))
        .withColumns(
            {
                "on_topic": F.get(topics, position),
                "on_ticker": F.get(tickers, position - list_length(topics)),
            }
        )
        .filter("on_topic IS NOT NULL OR on_ticker IS NOT NULL")
        .selectExpr(
            *keep,
            *ARTICLE_FIELDS,
            "type",
            "on_topic.topic",
            "on_topic.relevance_score AS topic_relevance_score",
            "on_ticker.ticker",
            "on_ticker.ticker_sentiment_score",
            "on_ticker.ticker_sentiment_label",
        )
    )
