"""Top-100 index analytics: levels, risk and composition.

Unpartitioned windows operate on one row per calendar day, regardless of input size.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinweir.analytics import entities
from coinweir.functions.numbers import finite
from coinweir.functions.text import list_length
from coinweir.functions.times import parse_time, utc_day, utc_month
from coinweir.operators.evaluation import with_computed_once
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.normalize import convert_nanos, floor_times
from coinweir.operators.series import nearest_before, scan_series

VOLATILITY_DAYS = 30
TRADING_DAYS_PER_YEAR = 365
UNTAGGED = "(none)"

_SMALL_ARRAY_THRESHOLD = 2000


def compute_daily_bars(snapshots: DataFrame) -> DataFrame:
    """Compute OHLC bars per UTC day. Repeated polls of the same timestamp count as one tick."""
    return (
        entities.levels(snapshots)
        .groupBy(utc_day(F.col("time")).alias("day"))
        .agg(
            F.min_by("value", "time").alias("open"),
            F.max("value").alias("high"),
            F.min("value").alias("low"),
            F.max_by("value", "time").alias("close"),
            F.count("*").alias("tick_count"),
            F.max("time").alias("close_time"),
        )
    )


def compute_daily_returns(snapshots: DataFrame) -> DataFrame:
    """Compute each day's ``close`` and ``daily_return``. Returns spanning a gap aren't daily, so they are null."""
    previous_day_window = Window.orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    daily_return = F.col("close") / F.max("close").over(previous_day_window) - 1
    return entities.get_daily_closes(snapshots).withColumn("daily_return", daily_return)


def compute_risk_series(snapshots: DataFrame) -> DataFrame:
    """Compute the daily return, annualised volatility over 30 calendar days, and drawdown."""
    day_window = Window.orderBy(F.unix_date("day"))
    rolling_stddev = F.stddev_samp("daily_return").over(
        day_window.rangeBetween(1 - VOLATILITY_DAYS, 0)
    )
    return (
        compute_daily_returns(snapshots)
        .withColumn("volatility_30", rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR))
        .withColumn("peak", F.max("close").over(day_window))
        .withColumn("drawdown", F.col("close") / F.col("peak") - 1)
    )


def _select_ids_and_weights(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    array_exprs = "constituents.id AS ids", "constituents.weight AS weights"
    return snapshots.selectExpr("fetch_id", "last_update", *array_exprs, *extra_columns)


def _deduplicate_constituents(baskets: DataFrame) -> DataFrame:
    """Deduplicate ``ids`` and ``weights`` to one entry per non-null id, keeping its largest finite weight, if any.

    Only arrays with duplicate or null ids are sorted, and these are rare.
    """
    sorted_entries = F.sort_array(
        F.arrays_zip("ids", F.transform("weights", finite).alias("weights")), asc=False
    )
    has_unique_non_null_ids = F.expr(
        "array_size(array_except(ids, array(NULL))) = array_size(ids)"
    )
    first_per_id = F.expr(
        "filter(entries, (e, i) -> e.ids IS NOT NULL AND e.ids IS DISTINCT FROM get(entries, i - 1).ids)"
    )
    with_entries = with_computed_once(
        baskets, "entries", F.when(~has_unique_non_null_ids, sorted_entries)
    )
    return with_computed_once(with_entries, "entries", first_per_id).withColumns(
        {
            "ids": F.coalesce("entries.ids", "ids"),
            "weights": F.coalesce("entries.weights", "weights"),
        }
    )


def _explode_holdings(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per ``coin_id``, with its ``weight``."""
    exploded = baskets.select("*", F.posexplode("ids").alias("place", "coin_id"))
    return exploded.withColumn("weight", finite(F.get("weights", F.col("place"))))


def find_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Find coins that entered or left the index between consecutive available end-of-day baskets."""
    valid_snapshots = entities.parse_snapshot_times(
        _select_ids_and_weights(snapshots.filter(F.exists("constituents", F.isnotnull)))
    )
    with_day = valid_snapshots.withColumn("day", utc_day(F.col("time")))
    baskets = get_latest_per_key(
        with_day, ["day"], ["ids", "weights"], ["time", "fetch_id"]
    )
    day_window = Window.orderBy("day")
    with_adjacent_days = baskets.withColumns(
        {
            "before": F.lag("day").over(day_window),
            "after": F.lead("day").over(day_window),
        }
    )
    # Compare each basket with the previous and the next. A coin on only one side has entered or left.
    stack_expr = "stack(2, day, before, 'entered', after, day, 'left') AS (day, previous_day, change)"
    comparison_sides = with_adjacent_days.selectExpr(
        stack_expr, "ids", "weights"
    ).dropna(subset=["day", "previous_day"])
    return (
        _explode_holdings(_deduplicate_constituents(comparison_sides))
        .groupBy("day", "coin_id", "previous_day")
        .agg(
            F.max("change").alias("change"),
            F.max("weight").alias("weight"),
            F.count("*").alias("sides"),
        )
        .filter("sides = 1")
        .drop("sides")
    )


def _sort_weights_desc() -> Column:
    """Sort a basket's weights in descending order, with non-finite weights last."""
    sorted_weights = F.sort_array("weights", asc=False)
    # NaN and infinity would sort first. They are rare, so check each weight only if the maximum is non-finite.
    sorted_finite_weights = F.sort_array(F.transform("weights", finite), asc=False)
    return F.when(finite(F.array_max("weights")).isNotNull(), sorted_weights).otherwise(
        sorted_finite_weights
    )


def compute_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute the top coin's share, the top-ten share and the Herfindahl index per snapshot.

    Shares are normalised by the positive weights present, so truncated lists still sum to 1. Each
    snapshot is aggregated map-side, so only one row per snapshot is shuffled.
    """
    baskets = _deduplicate_constituents(_select_ids_and_weights(snapshots))
    ranked = with_computed_once(
        baskets, "leaders", F.slice(_sort_weights_desc(), 1, 10)
    )
    top_ten_weight = F.expr(
        "aggregate(leaders, 0d, (total, weight) -> total + greatest(weight, 0))"
    )
    with_top_weights = ranked.withColumns(
        {"top": F.get("leaders", 0), "top_ten": top_ten_weight}
    )
    weight = F.col("weight")
    total_weight = F.sum(weight)
    scaled_weight = weight / F.col("top")
    return (
        _explode_holdings(
            with_computed_once(
                with_top_weights, "last_update", parse_time(F.col("last_update"))
            )
        )
        .filter(weight > 0)
        .groupBy("fetch_id", "last_update")
        .agg(
            F.count("*").cast("int").alias("coin_count"),
            F.min(F.when(weight == F.col("top"), F.col("coin_id"))).alias(
                "top_coin_id"
            ),
            (F.max(weight) / total_weight).alias("top_share"),
            (F.max("top_ten") / total_weight).alias("top10_share"),
            (
                F.sum(scaled_weight * scaled_weight) / F.pow(F.sum(scaled_weight), 2)
            ).alias("hhi"),
        )
    )


def compute_monthly_weights(snapshots: DataFrame) -> DataFrame:
    """Compute each coin's monthly weight statistics and best rank across the snapshots that contain it.

    Snapshots are shuffled as arrays and ranks are looked up in each snapshot's sorted weights, so
    the exploded rows (about 100 per snapshot) are never sorted or shuffled.
    """
    with_time = entities.parse_snapshot_times(_select_ids_and_weights(snapshots))
    baskets = get_latest_per_key(with_time, ["time"], ["ids", "weights"], ["fetch_id"])
    ranked = _deduplicate_constituents(baskets).withColumns(
        {"ranking": _sort_weights_desc(), "month": utc_month(F.col("time"))}
    )
    # A linear scan per coin is fastest for small arrays; use binary search for large ones.
    binary_search_ranks = F.expr(
        """transform(weights, weight -> 1 + aggregate(sequence(30, 0), 0, (heavier, power) ->
        heavier + if(get(ranking, heavier + shiftleft(1, power) - 1) > weight, shiftleft(1, power), 0)))"""
    )
    rank = F.coalesce(
        F.get("ranks", F.col("place")),
        F.array_position("ranking", F.col("weight")).cast("int"),
    )
    return (
        _explode_holdings(
            ranked.withColumn(
                "ranks",
                F.when(
                    F.array_size("weights") > _SMALL_ARRAY_THRESHOLD,
                    binary_search_ranks,
                ),
            )
        )
        .filter("weight IS NOT NULL")
        .withColumn("rank", rank)
        .groupBy("coin_id", "month")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.avg("weight").alias("avg_weight"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
            F.min("rank").alias("best_rank"),
            F.max_by("weight", "time").alias("last_weight"),
        )
    )


def compute_return_attribution(snapshots: DataFrame) -> DataFrame:
    """Decompose the index's daily close-to-close return into an additive ``contribution`` per coin.

    A coin's index points are the closing level times its share of the positive weights. Only each
    day's closing snapshot is exploded.
    """
    has_valid_constituent = F.exists(
        "constituents",
        lambda coin: coin["id"].isNotNull() & (finite(coin["weight"]) > 0),
    )
    valid_snapshots = snapshots.filter(
        (finite(F.col("value")) > 0) & has_valid_constituent
    )
    with_day = entities.parse_snapshot_times(
        _select_ids_and_weights(valid_snapshots, "value")
    ).withColumn("day", utc_day(F.col("time")))
    closes = get_latest_per_key(
        with_day, ["day"], ["value", "ids", "weights"], ["time", "fetch_id"]
    )
    points = (
        F.col("value")
        * F.col("weight")
        / F.sum("weight").over(Window.partitionBy("day"))
    )
    holdings = (
        _explode_holdings(_deduplicate_constituents(closes))
        .filter("weight > 0")
        .withColumn("points", points)
    )
    # Emit each close twice: for its own day and as the next day's baseline.
    stack_expr = "stack(2, day, points, NULL, NULL, day + 1, NULL, points, value) AS (day, points, previous, base)"
    paired_points = (
        holdings.selectExpr("coin_id", stack_expr)
        .groupBy("day", "coin_id")
        .agg(*(F.max(name).alias(name) for name in ("points", "previous", "base")))
    )
    day_window = Window.partitionBy("day")
    previous_points = F.zeroifnull("previous")
    current_points = F.zeroifnull("points")
    membership = (
        F.when(F.isnull("previous"), "entered")
        .when(F.isnull("points"), "left")
        .otherwise("held")
    )
    return (
        paired_points.withColumns(
            {
                "base": F.max("base").over(day_window),
                "listed": F.count("points").over(day_window),
            }
        )
        .filter("base IS NOT NULL AND listed > 0")
        .select(
            "day",
            "coin_id",
            membership.alias("membership"),
            previous_points.alias("previous_points"),
            current_points.alias("points"),
            ((current_points - previous_points) / F.col("base")).alias("contribution"),
        )
    )


def compute_tag_exposure(lake_rows: DataFrame, coin_records: DataFrame) -> DataFrame:
    """Compute index weight per timestamp and coin tag, using point-in-time tags to avoid look-ahead bias.

    A coin's full weight counts towards each of its tags. To avoid a range join, holdings and metadata
    are unioned into one series per coin and the tags are forward-filled onto the holdings.
    """
    holdings = (
        floor_times(convert_nanos(lake_rows))
        .select(
            "id",
            F.col("last_update").alias("time"),
            finite(F.col("weight")).alias("weight"),
        )
        .dropna()
        .groupBy("id", "time")
        .agg(F.max("weight").alias("weight"), F.lit(True).alias("is_holding"))
    )
    tags = F.coalesce(
        F.array_except("tags", F.array(F.lit(""), F.lit(None))), F.array()
    )
    metadata = get_latest_per_key(
        coin_records.filter("id IS NOT NULL"), ["id", "fetched_at"], ["tags"]
    ).select(
        "id",
        F.col("fetched_at").alias("time"),
        tags.alias("tags"),
        F.lit(False).alias("is_holding"),
    )
    series = holdings.unionByName(metadata, allowMissingColumns=True)
    known_tags = F.col("known_tags")
    return (
        scan_series(
            series,
            ["id"],
            ["time", "is_holding"],
            known_tags=nearest_before(F.col("tags")),
        )
        .filter("is_holding")
        .withColumn(
            "tag",
            F.explode(
                F.when(list_length(known_tags) > 0, known_tags).otherwise(
                    F.lit([UNTAGGED])
                )
            ),
        )
        .groupBy(F.col("time").alias("last_update"), "tag")
        .agg(F.count("*").alias("coin_count"), F.sum("weight").alias("total_weight"))
    )
