"""Compare each named query with its reference SQL on collected, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coinweir.catalog import get_all_queries
from tests.builders import write_tables
from tests.compare import assert_results_equal, run_sql, collect_reference_sql

QUERIES = get_all_queries()
REFERENCE_SQL = collect_reference_sql()

# Queries whose plan depends on input size: they check a table's size, partition by range or use a lookup join.
SIZE_DEPENDENT_QUERIES = (
    "category_leaderboard",
    "coin_identity_groups",
    "coin_metadata_history",
    "coin_platform_lineage",
    "collected_table_build",
    "daily_run_ledger",
    "etf_totals_revisions",
    "file_catalog",
    "history_plus_daily",
    "index_tag_exposure",
    "json_archive_sink",
    "latest_history_snapshot",
    "latest_raw_snapshot",
    "news_market_context",
    "ticker_co_mentions",
    "ticker_influence_rank",
    "ticker_rolling_sentiment",
    "unloaded_files",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {
        "collected": data_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[tables])
        if name in REFERENCE_SQL:
            expected = run_sql(REFERENCE_SQL[name], data_dirs[tables])
            assert expected.num_rows > 0 or tables == "empty"
            assert_results_equal(result_df, expected)
        else:
            assert (result_df.toArrow().num_rows == 0) == (tables == "empty")

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(check_query, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["collected", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_results_equal(
        QUERIES[name](spark, awkward_dir), run_sql(REFERENCE_SQL[name], awkward_dir)
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
