import pandas as pd
import pytest

from coinweir.catalog import get_all_queries
from coinweir.cli import EXIT_REJECTED_FILES, main
from coinweir.sources.tables import read_table
from coinweir.streaming.market import LatestCoinWeights
from tests.builders import at, land, with_fetch_metadata, write_tables
from tests.compare import collect_tuples


def test_daily_then_rebuild_into_a_renamed_table(spark, tmp_path, capsys):
    land(tmp_path / "raw", "fear_greed/daily/1.json", {"data": {"value": 5}})
    target_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    assert main(["daily", "--raw", str(tmp_path / "raw"), *target_args]) == 0
    assert "loaded" in capsys.readouterr().out
    assert (
        main(
            [
                "rebuild",
                "--feed",
                "fear_greed",
                "--table",
                "fear_greed=mood",
                *target_args,
            ]
        )
        == 0
    )
    assert [
        row.value
        for row in spark.read.parquet(str(tmp_path / "warehouse" / "mood")).collect()
    ] == [5]


def test_rejected_files_fail_only_the_first_ingest(spark, tmp_path, lake, warehouse):
    # Synthetic inputs: one truncated download and one empty download.
    land(tmp_path / "raw", "news/daily/1.json", '{"feed": [')
    land(tmp_path / "raw", "news/daily/2.json", "")
    command = [
        "ingest",
        "--raw",
        str(tmp_path / "raw"),
        "--lake",
        lake.root,
        "--warehouse",
        warehouse.root,
    ]
    assert [main(command), main(command)] == [EXIT_REJECTED_FILES, 0]
    assert sorted(collect_tuples(lake.recorded("quarantine").select("body"))) == [
        ("",),
        ('{"feed": [',),
    ]


def test_populates_new_warehouse_from_raw_files_and_legacy_lake(
    spark, tmp_path, lake, warehouse
):
    land(tmp_path / "raw", "fear_greed/daily/1.json", {"data": {"value": 1}})
    land(tmp_path / "raw", "fear_greed/daily/2.json", {"data": {"value": 2}})
    land(
        tmp_path / "raw", "fear_greed/history/historical.json", {"data": [{"value": 3}]}
    )
    (tmp_path / "older").mkdir()
    pd.DataFrame({"value": [4]}).to_parquet(tmp_path / "older" / "day.parquet")
    raw_args = ["--raw", str(tmp_path / "raw")]
    feed_args = ["--feed", "fear_greed"]
    target_args = ["--lake", lake.root, "--warehouse", warehouse.root]
    commands = [
        ["check", *raw_args, "--lake", lake.root],
        ["archive", *raw_args, "--output", str(tmp_path / "archive")],
        ["load", *raw_args, *feed_args, *target_args],
        ["publish", *feed_args, *target_args],
        ["backfill", *raw_args, *target_args],
        ["adopt", "--input", f"fear_greed={tmp_path / 'older'}", "--lake", lake.root],
        ["publish", *feed_args, *target_args],
        ["status", *raw_args, *target_args],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert sorted(
        row.value
        for row in spark.read.parquet(f"{warehouse.root}/fear_greed").collect()
    ) == [1, 2, 3, 4]
    assert collect_tuples(
        spark.read.json(str(tmp_path / "archive")).select("payload.value")
    ) == [(2,)]
    assert main(["migrate", *target_args, "--save", str(tmp_path / "profile")]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "profile"))
        .where("column_name = 'value'")
        .first()
        .distinct_count
        == 4
    )


@pytest.mark.parametrize("command", ["daily", "ingest"])
def test_reads_per_feed_input_folders_and_reports_missing_ones(
    spark, tmp_path, warehouse, capsys, command
):
    land(tmp_path, "provider/mood, [live]/1.json", {"data": {"value": 1}})
    land(
        tmp_path,
        "provider/mood, [live]/historical/2.json",
        {"data": {"value": 2}},
        "2025-01-02",
    )
    input_args = [
        "--input",
        f"fear_greed={tmp_path}/provider/mood, [live]",
        "--input",
        f"news/history={tmp_path}/nowhere",
    ]
    assert (
        main(
            [
                command,
                *input_args,
                "--lake",
                str(tmp_path / "lake"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == EXIT_REJECTED_FILES
    )
    assert f"{tmp_path}/nowhere is missing" in capsys.readouterr().err
    assert [
        row.value
        for row in spark.read.parquet(f"{warehouse.root}/fear_greed").collect()
    ] == [1]


@pytest.mark.parametrize("root", ["nowhere", "."], ids=["missing", "other layout"])
def test_invalid_landing_area_exits_with_error(spark, tmp_path, lake, warehouse, root):
    with pytest.raises(SystemExit, match="no landing area"):
        main(
            [
                "daily",
                "--raw",
                str(tmp_path / root),
                "--lake",
                lake.root,
                "--warehouse",
                warehouse.root,
            ]
        )


def test_flow_pages_converts_html_to_csv(spark, tmp_path):
    land(
        tmp_path,
        "pages/flows.html",
        "<tbody><tr></tr><tr><td>2 Oct 2024</td><td>(1,012.5)</td></tr></tbody>",
    )
    assert (
        main(
            [
                "flow-pages",
                "--source",
                str(tmp_path / "pages"),
                "--output",
                str(tmp_path / "csv"),
            ]
        )
        == 0
    )
    (part_file,) = (tmp_path / "csv").glob("part-*")
    (record,) = part_file.read_text().splitlines()
    assert record.endswith(',1,2 Oct 2024,"-1,012.5"')


def test_landed_files_are_collected_once_and_feed_a_resumable_stream(spark, tmp_path):
    raw_dir, data_dir, state_dir = (
        str(tmp_path / name) for name in ("raw", "data", "state")
    )

    def collect_and_stream() -> list:
        assert main(["collect", "--raw", raw_dir, "--data", data_dir]) == 0
        assert (
            main(["stream", "coin-weights", "--data", data_dir, "--state", state_dir])
            == 0
        )
        return sorted(
            collect_tuples(
                LatestCoinWeights(spark, state_dir).read().select("coin_id", "in_index")
            )
        )

    land(
        tmp_path / "raw",
        "index/daily/1.json",
        {"last_update": "20250102T000000", "constituents": [{"id": 1}]},
    )
    assert collect_and_stream() == [(1, True)]
    snapshots = [
        {"update_time": f"2025010{day}T000000", "constituents": [{"id": day}]}
        for day in (1, 3)
    ]
    land(tmp_path / "raw", "index/history/historical.json", snapshots)
    assert collect_and_stream() == [(1, False), (3, True)]
    assert (
        read_table(spark, data_dir, "index_snapshots")
        .select("fetch_id")
        .distinct()
        .count()
        == 3
    )
    assert [
        read_table(spark, data_dir, name).count()
        for name in ("index_snapshots", "raw_files", "etf_totals")
    ] == [
        3,
        2,
        0,
    ]


def test_collect_makes_lake_and_flow_downloads_queryable(spark, tmp_path):
    raw_dir, lake_dir, data_dir = (
        str(tmp_path / name) for name in ("raw", "lake", "data")
    )
    land(
        tmp_path / "raw",
        "index/daily/1.json",
        {"last_update": "20250102T000000", "constituents": [{"id": 1}]},
    )
    land(tmp_path, "flows/a.csv", "Date,IBIT\n02 Oct 2024,1.5\n")
    assert (
        main(
            [
                "daily",
                "--raw",
                raw_dir,
                "--lake",
                lake_dir,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "collect",
                "--raw",
                raw_dir,
                "--data",
                data_dir,
                "--from-lake",
                lake_dir,
                "--from-flows",
                str(tmp_path / "flows"),
            ]
        )
        == 0
    )
    queries = get_all_queries()
    assert collect_tuples(
        queries["lake_snapshot_publish"](spark, data_dir).select(
            "coin_id", "last_update"
        )
    ) == [(1, at("2025-01-02"))]
    assert collect_tuples(
        queries["etf_fund_flow_trends"](spark, data_dir).select("fund", "flow")
    ) == [("IBIT", 1.5)]


def test_query_accepts_parameters_and_saves_result(spark, data_dir, tmp_path):
    command = ["query", "newest_n_records", "--data", data_dir]
    assert (
        main(
            [
                *command,
                "--set",
                "start=3",
                "--set",
                "limit=2",
                "--save",
                str(tmp_path / "page"),
            ]
        )
        == 0
    )
    assert sorted(
        row.place for row in spark.read.parquet(str(tmp_path / "page")).collect()
    ) == [3, 4]
    with pytest.raises(SystemExit, match="it takes: start, limit"):
        main([*command, "--set", "size=3"])


@pytest.mark.parametrize(
    ("name", "settings", "column", "expected"),
    [
        ("ticker_watchlist_filter", ["watchlist=A,B"], "url", ["both"]),
        ("coin_universe_filter", ["first_id=5", "last_id=2000"], "id", [2000]),
        (
            "backfill_progress",
            ["start=2025-01-01T12:00"],
            "reached_start",
            [False, True],
        ),
        ("history_range_slice", ["news_start=2025-01-01T12:00"], "url", ["one"]),
    ],
)
def test_query_filters_are_configurable(
    spark, tmp_path, name, settings, column, expected
):
    articles = (
        {
            "url": url,
            "time_published": published,
            "ticker_sentiment": [{"ticker": ticker} for ticker in tickers],
        }
        for url, published, tickers in (
            ("both", "20250101T000000", "AB"),
            ("one", "20250102T000000", "A"),
        )
    )
    data_dir = write_tables(
        tmp_path,
        news_articles=with_fetch_metadata(*articles),
        coin_records=with_fetch_metadata({"id": 4}, {"id": 2000}),
    )
    assert (
        main(
            [
                "query",
                name,
                "--data",
                data_dir,
                *(f"--set={setting}" for setting in settings),
                "--save",
                f"{data_dir}/out",
            ]
        )
        == 0
    )
    assert (
        sorted(row[column] for row in spark.read.parquet(f"{data_dir}/out").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("name", "parameter"),
    [
        ("approx_ticker_reach", "summary_folder"),
        ("category_clusters", "model_folder"),
        ("coin_dimension_upsert", "table_folder"),
        ("news_article_upsert", "table_folder"),
    ],
)
def test_state_is_saved_to_configured_folder(spark, tmp_path, name, parameter):
    article = {
        "url": "u",
        "time_published": "20250101T000000",
        "ticker_sentiment": [{"ticker": "X"}],
    }
    category = {"id": "a", "market_cap": 7.0, "volume": 3.0, "num_tokens": 3}
    data_dir = write_tables(
        tmp_path,
        news_articles=with_fetch_metadata(article),
        coin_records=with_fetch_metadata({"id": 1}),
        category_records=with_fetch_metadata(category),
    )
    assert (
        main(
            [
                "query",
                name,
                "--data",
                data_dir,
                "--set",
                f"{parameter}={tmp_path}/state",
            ]
        )
        == 0
    )
    assert list((tmp_path / "state").rglob("*.parquet"))


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
