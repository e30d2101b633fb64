"""Exchange-traded fund flows: revisions, reconciliation and trends."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinweir.functions.numbers import finite
from coinweir.functions.times import parse_iso_date, utc_day
from coinweir.operators.evaluation import with_non_null_column
from coinweir.operators.latest import get_latest_per_key
from coinweir.operators.series import changes, nearest_before, scan_series, total_before
from coinweir.schemas import FUNDS
from coinweir.sources import flows

# Rounding tolerances: $1 for the totals feed and $0.05 million for the flow files.
TOTALS_TOLERANCE = 1.0
FILE_TOLERANCE = 0.05


def _parse_trade_dates(totals: DataFrame) -> DataFrame:
    return with_non_null_column(
        totals, "trade_date", parse_iso_date(F.col("trade_date"))
    )


def _get_valid_inflows(totals: DataFrame) -> DataFrame:
    return _parse_trade_dates(
        totals.filter(finite(F.col("total_net_inflow")).isNotNull())
    )


def get_latest_inflows(totals: DataFrame) -> DataFrame:
    """Return the most recently reported ``total_net_inflow`` for each ``trade_date``."""
    return get_latest_per_key(
        _get_valid_inflows(totals), ["trade_date"], ["total_net_inflow"]
    )


def get_latest_flows(files: DataFrame) -> DataFrame:
    """Return the latest flow record for each ``trade_date``, with one column per fund plus ``Total``."""
    lines = get_latest_per_key(
        flows.flow_lines(files),
        ["Date"],
        ["line"],
        ["fetched_at", "file_id", "line_no"],
    )
    return flows.with_amounts(lines).withColumnRenamed("Date", "trade_date")


def find_inflow_revisions(totals: DataFrame) -> DataFrame:
    """Find every revision to a day's inflow. Overwriting the table with each response hides this history."""
    inflow = F.col("total_net_inflow")
    reported_inflows = get_latest_per_key(
        _get_valid_inflows(totals), ["trade_date", "fetched_at"], ["total_net_inflow"]
    )
    inflow_changes = changes(
        reported_inflows, ["trade_date"], "fetched_at", ["total_net_inflow"]
    )
    revisions = scan_series(
        inflow_changes,
        ["trade_date"],
        ["fetched_at"],
        revision_no=total_before(F.lit(1)),
        old_inflow=nearest_before(inflow),
    )
    return revisions.filter("revision_no > 0").select(
        "trade_date",
        F.col("revision_no").cast("int"),
        F.col("fetched_at").alias("revised_at"),
        "old_inflow",
        inflow.alias("new_inflow"),
        F.datediff(utc_day(F.col("fetched_at")), "trade_date").alias("days_after"),
    )


def find_cumulative_mismatches(totals: DataFrame) -> DataFrame:
    """Find days where the change in a response's cumulative inflow differs from that day's inflow.

    Each window partition holds one row per date of a single response, which bounds its size.
    """
    fetch_window = Window.partitionBy("fetch_id").orderBy("trade_date")
    cumulative = finite(F.col("cum_net_inflow"))
    gap = (
        cumulative
        - F.lag(cumulative).over(fetch_window)
        - finite(F.col("total_net_inflow"))
    )
    daily_totals = get_latest_per_key(
        _parse_trade_dates(totals),
        ["fetch_id", "trade_date"],
        ["total_net_inflow", "cum_net_inflow"],
        ["item_no"],
    )
    return daily_totals.select(
        "fetch_id",
        "trade_date",
        F.lag("trade_date").over(fetch_window).alias("previous_date"),
        "total_net_inflow",
        "cum_net_inflow",
        F.round(gap, 2).alias("gap"),
    ).filter(F.abs("gap") > TOTALS_TOLERANCE)


def reconcile_flows(files: DataFrame, totals: DataFrame) -> DataFrame:
    """Reconcile each day's summed fund flows against the file total and the totals feed, in millions."""

    def exceeds_tolerance(total_column: str) -> Column:
        return (
            F.abs(F.round(F.col(total_column) - F.col("fund_sum"), 6)) > FILE_TOLERANCE
        )

    fund_sum = reduce(
        lambda acc, flow: acc + flow, (F.coalesce(fund, F.lit(0.0)) for fund in FUNDS)
    )
    file_totals = get_latest_flows(files).select(
        "trade_date",
        F.round(fund_sum, 6).alias("fund_sum"),
        F.col("Total").alias("stated_total"),
    )
    feed_totals = get_latest_inflows(totals).select(
        "trade_date", (F.col("total_net_inflow") / 1e6).alias("feed_total")
    )
    status = (
        F.when(F.isnull("fund_sum"), "feed_only")
        .when(F.isnull("feed_total"), "file_only")
        .when(
            F.isnull("stated_total") | exceeds_tolerance("stated_total"),
            "bad_file_total",
        )
        .when(exceeds_tolerance("feed_total"), "mismatch")
        .otherwise("match")
    )
    return file_totals.join(feed_totals, "trade_date", "full").withColumn(
        "status", status
    )


def compute_fund_trends(files: DataFrame) -> DataFrame:
    """Compute each fund's daily flow, cumulative sum, five-day rolling sum and current streak.

    Streaks count consecutive inflow (positive) or outflow (negative) days, skipping days with no data.
    """
    fund_window = Window.partitionBy("fund").orderBy("trade_date")
    sign = F.signum("flow").cast("int")
    fund_flows = (
        get_latest_flows(files)
        .unpivot("trade_date", list(FUNDS), "fund", "flow")
        .filter("flow IS NOT NULL")
        .withColumns(
            {
                "place": F.row_number().over(fund_window),
                "turns": ~sign.eqNullSafe(F.lag(sign).over(fund_window)),
            }
        )
    )
    streak_start = F.max(F.when(F.col("turns"), F.col("place"))).over(fund_window)
    return fund_flows.select(
        "fund",
        "trade_date",
        "flow",
        F.round(F.sum("flow").over(fund_window), 6).alias("cum_flow"),
        F.round(F.sum("flow").over(fund_window.rowsBetween(-4, 0)), 6).alias("flow_5"),
        (sign * (F.col("place") - streak_start + 1)).alias("streak"),
    )
