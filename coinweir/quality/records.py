"""Record-level data quality checks."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinweir.functions.labels import sentiment_label
from coinweir.functions.numbers import finite, parse_number
from coinweir.functions.text import ascii_lower, list_length
from coinweir.functions.times import to_millis, parse_time, utc_day
from coinweir.operators.evaluation import with_non_null_column
from coinweir.schemas import RECEIPT_ORDER

# Published weights are rounded, so a complete index sums to 100 only within this tolerance.
WEIGHT_TOLERANCE = 0.5

# Feeds are fetched at least daily, so older data should have appeared in an earlier fetch.
STALE_AFTER = timedelta(days=1)

LABEL_CHECK_RESULTS = ("unlabelled", "matching", "misspelt", "wrong")


def find_missing_name_or_symbol(
    constituents_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return flattened index rows with a null name or symbol; ``missing`` names the field, or is ``both``."""
    missing_field = (
        F.when(F.isnotnull("symbol"), "name")
        .when(F.isnotnull("name"), "symbol")
        .otherwise("both")
    )
    return constituents_df.filter("name IS NULL OR symbol IS NULL").select(
        *passthrough_columns,
        F.col("id").alias("coin_id"),
        "last_update",
        missing_field.alias("missing"),
    )


def check_index_weights(snapshots_df: DataFrame) -> DataFrame:
    """Check that each index snapshot has no missing weights, a weight sum near 100 and no duplicate coins.

    A truncated response still parses and can only be detected from its weights. Each snapshot is
    aggregated in the task that reads it, so only one row per snapshot is shuffled.
    """
    distinct_id_count = list_length(
        F.expr("array_except(constituents.id, array(NULL))")
    ).alias("distinct_ids")
    weight = finite(F.col("item.weight"))
    metrics_df = (
        snapshots_df.select("fetch_id", "constituents", distinct_id_count)
        .withColumn("item", F.explode_outer("constituents"))
        .groupBy("fetch_id")
        .agg(
            F.count("item").cast("int").alias("constituent_count"),
            (F.count("item") - F.count(weight)).cast("int").alias("null_weights"),
            (F.count("item.id") - F.max("distinct_ids"))
            .cast("int")
            .alias("repeated_ids"),
            F.round(F.coalesce(F.sum(weight), F.lit(0.0)), 4).alias("weight_sum"),
        )
    )
    is_within_tolerance = F.col("weight_sum").between(
        100 - WEIGHT_TOLERANCE, 100 + WEIGHT_TOLERANCE
    )
    return metrics_df.withColumn(
        "passed",
        (F.col("null_weights") == 0)
        & (F.col("repeated_ids") == 0)
        & is_within_tolerance,
    )


def profile_batches(dfs_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct items and populated columns per feed and response.

    More rows than items indicates duplicates; fewer columns than usual indicates an all-null field.
    """

    def select_non_null_mask(feed: str, df: DataFrame) -> DataFrame:
        data_columns = [name for name in df.columns if name not in RECEIPT_ORDER]
        # Use one bit per column, so a single number per item is shuffled regardless of table width.
        non_null_mask = F.expr(
            " + ".join(
                f"if(`{name}` IS NULL, 0, {1 << bit_index}L)"
                for bit_index, name in enumerate(data_columns)
            )
        )
        return df.select(
            F.lit(feed).alias("feed"), *RECEIPT_ORDER, non_null_mask.alias("filled")
        )

    return (
        reduce(
            DataFrame.unionByName,
            (select_non_null_mask(feed, df) for feed, df in dfs_by_feed.items()),
        )
        .groupBy("feed", "fetch_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.count("*").alias("row_count"),
            F.count_distinct("item_no").alias("item_count"),
            F.bit_count(F.bit_or("filled")).alias("column_count"),
        )
    )


def profile_time_formats(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Report the value count and time range for each format found in each timestamp column.

    Values counted as ``unreadable`` become null when loaded.
    """
    values_df = reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("column_name"), F.col(name).alias("text"))
            for name, df in dfs_by_column.items()
        ),
    )
    text = F.col("text")
    time_format = (
        F.when(text.isNull(), "missing")
        .when(F.isnull("time"), "unreadable")
        .when(~text.contains("-"), "compact")
        .when(text.endswith("Z"), "iso_utc")
        .when(F.substring(text, -6, 1).isin("+", "-"), "iso_offset")
        .otherwise("iso_plain")
    )
    return (
        values_df.withColumn("time", parse_time(text))
        .groupBy("column_name", time_format.alias("form"))
        .agg(
            F.count("*").alias("value_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def get_latest_time_per_response(df: DataFrame, event_time: Column) -> DataFrame:
    """Return each response's ``fetched_at`` and latest ``time``, for feeds that include historical data by design."""
    return df.groupBy("fetch_id", "fetched_at").agg(F.max(event_time).alias("time"))


def check_freshness(
    dfs_by_feed: Mapping[str, DataFrame], stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Report data age at fetch time (``fetched_at`` minus ``time``) per feed and day.

    A provider that keeps returning the same stale response passes all schema checks; only data age reveals it.
    ``early_count`` counts records timestamped after their fetch, which suggests clock skew or a wrong time zone.
    """
    feed_dfs = (
        df.select(F.lit(feed).alias("feed"), "fetched_at", "time")
        for feed, df in dfs_by_feed.items()
    )
    combined_df = reduce(DataFrame.unionByName, feed_dfs)
    age_millis = F.col("age_millis")
    return (
        with_non_null_column(
            combined_df,
            "age_millis",
            F.unix_millis("fetched_at") - F.unix_millis("time"),
        )
        .groupBy("feed", utc_day(F.col("fetched_at")).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            (F.avg(age_millis) / 1000).alias("avg_age_seconds"),
            (F.max(age_millis) / 1000).alias("max_age_seconds"),
            F.count_if(age_millis > to_millis(stale_after)).alias("stale_count"),
            F.count_if(age_millis < 0).alias("early_count"),
        )
    )


def _normalize_label(label: Column) -> Column:
    return F.translate(ascii_lower(F.trim(label)), "_", "-")


def check_label_agreement(articles_df: DataFrame) -> DataFrame:
    """Compare the provider's sentiment labels with the labels derived from their scores.

    A ``misspelt`` label differs only in case, surrounding spaces or underscores and can be normalized;
    a ``wrong`` label belongs to a different class. Duplicate rows are counted once.
    """
    deduplicated_df = articles_df.selectExpr(
        "fetch_id",
        "item_no",
        "overall_sentiment_score",
        "overall_sentiment_label",
        "ticker_sentiment.ticker_sentiment_score AS scores",
        "ticker_sentiment.ticker_sentiment_label AS labels",
    ).distinct()
    # Prepend the overall label to the ticker labels so a single posexplode yields both levels.
    labels = F.concat(
        F.array("overall_sentiment_label"), F.coalesce("labels", F.array())
    )
    is_overall = F.col("place") == 0
    ticker_score = parse_number(F.get("scores", F.col("place") - 1))
    score = F.when(is_overall, finite(F.col("overall_sentiment_score"))).otherwise(
        ticker_score
    )
    label = F.col("label")
    expected_label = F.col("expected_label")
    check_result = (
        F.when(label.isNull(), "unlabelled")
        .when(label == expected_label, "matching")
        .when(_normalize_label(label) == _normalize_label(expected_label), "misspelt")
        .otherwise("wrong")
    )
    return (
        with_non_null_column(
            deduplicated_df.select("*", F.posexplode(labels).alias("place", "label")),
            "score",
            score,
        )
        .withColumn("expected_label", sentiment_label(F.col("score")))
        .withColumn("finding", check_result)
        .groupBy(
            F.when(is_overall, "overall").otherwise("ticker").alias("level"),
            "expected_label",
        )
        .agg(
            F.count("*").alias("checked"),
            *(
                F.count_if(F.col("finding") == name).alias(name)
                for name in LABEL_CHECK_RESULTS
            ),
        )
    )
