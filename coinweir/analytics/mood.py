"""Fear-and-greed analytics: trends, regimes and forward index returns.

Readings are aggregated to one row per calendar day before window functions are applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweir.analytics import entities
from coinweir.functions.labels import mood_band
from coinweir.functions.times import date_range, utc_day
from coinweir.operators.series import nearest_before, scan_series

HORIZON_DAYS = (1, 7, 30)


def compute_daily_trend(raw_readings: DataFrame) -> DataFrame:
    """Compute the daily low, high, close and seven-day moving average, forward-filling the close over gaps."""
    day_window = Window.orderBy("day")
    daily_stats = (
        entities.readings(raw_readings)
        .groupBy(utc_day(F.col("time")).alias("day"))
        .agg(
            F.count("*").alias("reading_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max_by("value", "time").alias("close"),
        )
        .withColumn(
            "until", F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
        )
    )
    is_observed = F.col("covered_day") == F.col("day")
    return (
        daily_stats.withColumn(
            "covered_day", F.explode(date_range(F.col("day"), F.col("until")))
        )
        .select(
            F.col("covered_day").alias("day"),
            F.when(is_observed, F.col("reading_count"))
            .otherwise(0)
            .alias("reading_count"),
            F.when(is_observed, F.col("low")).alias("low"),
            F.when(is_observed, F.col("high")).alias("high"),
            "close",
        )
        .withColumn("avg_7", F.avg("close").over(day_window.rowsBetween(-6, 0)))
    )


def find_regimes(raw_readings: DataFrame) -> DataFrame:
    """Find runs of consecutive days that closed in the same band. A day without a reading ends a run."""
    # Gaps and islands: the date minus the row number within the band is constant for each run.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("band").orderBy("day")
    )
    return (
        entities.get_daily_fear_greed(raw_readings)
        .withColumn("band", mood_band(F.col("value")))
        .withColumn("run", run_id)
        .groupBy("band", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").cast("int").alias("day_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select("start_day", "end_day", "band", "day_count", "low", "high")
    )


def compute_forward_returns(
    raw_readings: DataFrame,
    snapshots: DataFrame,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Aggregate close-to-close forward index returns by fear-and-greed band and horizon in days."""
    day_window = Window.orderBy(F.unix_date("day"))
    forward_returns = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            (
                F.max("close").over(day_window.rangeBetween(days, days))
                / F.col("close")
                - 1
            ).alias("move"),
        )
        for days in horizons
    ]
    return (
        entities.get_daily_closes(snapshots)
        .withColumn("moves", F.array(*forward_returns))
        .join(entities.get_daily_fear_greed(raw_readings), "day")
        .select(mood_band(F.col("value")).alias("band"), F.inline("moves"))
        .filter("move IS NOT NULL")
        .groupBy("band", "horizon_days")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("move").alias("avg_return"),
            F.median("move").alias("median_return"),
            F.avg((F.col("move") > 0).cast("double")).alias("up_share"),
        )
    )


def find_band_changes(readings: DataFrame) -> DataFrame:
    """Find readings whose band differs from the previous one. Expects deduplicated (``time``, ``value``) rows."""
    with_previous = scan_series(
        readings, [], ["time"], previous=nearest_before(F.struct("time", "value"))
    )
    return with_previous.select(
        F.col("time").alias("alert_time"),
        "value",
        mood_band(F.col("value")).alias("band"),
        F.col("previous.time").alias("previous_time"),
        F.col("previous.value").alias("previous_value"),
        mood_band(F.col("previous.value")).alias("previous_band"),
    ).filter("band <> previous_band")
