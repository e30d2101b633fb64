"""Compare sketch estimates with exact results on the collected tables and on inputs large enough to be approximated."""

import math

import pytest

from coinweir.analytics import queries, sketches, sql
from coinweir.sources.tables import read_table
from tests.compare import to_multiset, run_sql, collect_tuples


@pytest.fixture(scope="module")
def long_tail_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("long_tail")
    ticker_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 < 8 THEN 'in'
        WHEN id % 1000 < 13 THEN 'out' ELSE string(id) END"""
    spark.range(0, 150_000, 1, 3).selectExpr(
        "string(id) AS url",
        "string(id % 2) AS source",
        "if(id % 3 = 0, concat('20250', id % 4 + 1, '01T000000'), NULL) AS time_published",
        "timestamp_seconds(1750000000 + id) AS fetched_at",
        "sin(id) AS overall_sentiment_score",
        f"array(named_struct('ticker', {ticker_expr})) AS ticker_sentiment",
    ).write.parquet(str(folder / "news_articles.parquet"))
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir", "long_tail_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, tables):
    exact = {
        row[:2]: row[2:]
        for row in collect_tuples(run_sql(sql.EXACT_TICKER_REACH, tables))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_ticker_reach(spark, tables))
    }
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[key] == pytest.approx(counts, rel=0.05)
        for key, counts in exact.items()
    )


def test_reach_sketches_merge_across_overlapping_loads(spark, awkward_dir, tmp_path):
    news_df = read_table(spark, awkward_dir, "news_articles")
    for load_filter in ("item_no <= 2", "item_no >= 2"):
        sketches.append_reach_sketches(news_df.filter(load_filter), str(tmp_path))
    assert to_multiset(sketches.estimate_reach(spark, str(tmp_path))) == to_multiset(
        queries.approx_ticker_reach(spark, awkward_dir)
    )


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, tables):
    exact = {
        source: (scores, delays)
        for source, scores, delays in collect_tuples(
            run_sql(sql.SORTED_SCORES_AND_DELAYS, tables)
        )
    }
    rows = collect_tuples(queries.approx_sentiment_quantiles(spark, tables))
    assert sorted(row[0] for row in rows) == sorted(exact)
    for source, count, *estimates in rows:
        scores, delays = exact[source]
        assert count == len(scores)
        for estimate, values, quantile in zip(
            estimates, [scores] * 3 + [delays] * 2, [0.05, 0.5, 0.95, 0.5, 0.95]
        ):
            assert (
                estimate
                in values[
                    max(math.floor((quantile - 0.01) * count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )


def test_all_heavy_hitters_are_reported_within_error_bound(spark, tables, as_if_large):
    exact = dict(collect_tuples(run_sql(sql.EXACT_TICKER_COUNTS, tables)))
    total = sum(exact.values())
    reported = collect_tuples(queries.approx_heavy_tickers(spark, tables))
    assert {ticker for ticker, count in exact.items() if count >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for ticker, estimate, total_mentions in reported:
        assert exact[ticker] >= 0.004 * total
        assert abs(estimate - exact[ticker]) <= 0.001 * total
        assert total_mentions == total
