"""Tests for loading files from disk into the lake and warehouse. The malformed files are synthetic."""

import csv
from pathlib import Path

import pytest

from coinweir.plans import feeds, loads, publish
from coinweir.quality.files import validate_files, find_unloaded_files
from coinweir.sinks.archive import read_archive, write_archive
from coinweir.sinks.jdbc import JdbcWarehouse
from coinweir.sinks.warehouse import FolderWarehouse
from coinweir.sources.landing import filter_feed_files, read_landing, stream_landing
from coinweir.sources.tables import read_table
from coinweir.streaming.ingest import IncrementalIngest
from tests.builders import make_database_url, land, make_landing_df
from tests.compare import collect_tuples

ARTICLE = {
    "url": "u",
    "time_published": "20250102T030405",
    "topics": [{"topic": "t"}],
    "ticker_sentiment": [{"ticker": "X"}],
}


@pytest.fixture
def raw(tmp_path) -> Path:
    return tmp_path / "raw area"


def table(spark, warehouse, feed, *columns) -> list:
    return sorted(
        collect_tuples(
            warehouse.read(feed.table, feed.table_schema(spark)).select(*columns)
        )
    )


def collect_statuses(report_df) -> dict:
    return {row.feed: (row.status, row.row_count) for row in report_df.collect()}


def snapshots(lake) -> set:
    return set(collect_tuples(lake.catalog().select("feed", "folder", "snapshot_name")))


def read_exported_lines(lake, pattern: str) -> list[str]:
    return [
        line
        for part in Path(lake.root).glob(f"exports/{pattern}/*/*.csv")
        for line in part.read_text().splitlines()
    ]


class FailingWarehouse(FolderWarehouse):
    """Warehouse that fails after appending the Fear & Greed rows, before the load is logged."""

    def append(self, table, *args):
        super().append(table, *args)
        if table == feeds.FEAR_GREED.table:
            raise ConnectionError("lost")


def test_daily_run_loads_latest_file_per_feed(spark, raw, lake, warehouse):
    land(raw, "fear_greed/daily/z_old.json", {"data": {"value": 1}})
    land(raw, "fear_greed/daily/a.json", {"data": {"value": 2}}, "2025-01-02")
    land(raw, "fear_greed/daily/b 50%+[x]=y.json", {"data": {"value": 3}}, "2025-01-02")
    land(raw, "fear_greed/daily/c.json.tmp", {"data": {"value": 4}}, "2025-01-03")
    land(raw, "fear_greed/daily/nested/d.json", {"data": {"value": 5}}, "2025-01-03")
    land(raw, "news/daily/n.json", {"feed": [ARTICLE]})
    land(
        raw,
        "index/daily/i.json",
        {"data": {"value_24h_percentage_change": 2.5, "constituents": [{"id": 1}]}},
    )

    report_df = loads.run_daily(read_landing(spark, str(raw)), lake, warehouse)

    assert collect_statuses(report_df) == {
        "fear_greed": ("loaded", 1),
        "news": ("loaded", 2),
        "index": ("loaded", 1),
    }
    assert table(spark, warehouse, feeds.FEAR_GREED, "value") == [(3,)]
    assert snapshots(lake) == {
        ("fear_greed", "daily", "b 50%+[x]=y"),
        ("news", "daily", "n"),
        ("index", "daily", "i"),
    }
    assert collect_tuples(
        lake.read("index", "daily", feeds.INDEX.lake_schema(spark)).select(
            "percent_change_24h"
        )
    ) == [(2.5,)]
    assert [
        row["time_published"]
        for row in csv.DictReader(read_exported_lines(lake, "news/daily/plain"))
    ] == ["20250102T030405"] * 2


def test_empty_or_malformed_file_publishes_nothing_without_fallback_to_older_file(
    spark, raw, lake, warehouse
):
    land(raw, "news/daily/1.json", {"feed": [ARTICLE]})
    land(raw, "etf/daily/1.json", {"data": [{"date": "2025-01-01"}]})
    land(raw, "coins/daily/1.json", {"data": {"1": {"id": 1}}})
    loads.run_daily(read_landing(spark, str(raw)), lake, warehouse)
    land(raw, "news/daily/2.json", {"feed": []}, "2025-01-02")
    land(raw, "etf/daily/2.json", '{"data": [{"da', "2025-01-02")
    land(raw, "coins/daily/2 b.json", "", "2025-01-02")

    report_df = loads.run_daily(read_landing(spark, str(raw)), lake, warehouse)

    assert collect_statuses(report_df) == {
        "news": ("empty", 0),
        "etf": ("rejected", 0),
        "coins": ("rejected", 0),
    }
    assert len(table(spark, warehouse, feeds.NEWS, "url")) == 2
    assert table(spark, warehouse, feeds.ETF, "date") == [("2025-01-01",)]
    assert {name for _, _, name in snapshots(lake)} == {"1"}
    quarantined = sorted(
        collect_tuples(lake.recorded("quarantine").select("feed", "reason", "body"))
    )
    assert quarantined == [
        ("coins", "malformed", ""),
        ("etf", "malformed", '{"data": [{"da'),
    ]


def test_all_six_feeds_load_concurrently_into_jdbc_warehouse(spark, data_dir, lake):
    jdbc_warehouse = JdbcWarehouse(spark, make_database_url())
    first_run, rerun = (
        collect_statuses(
            loads.run_daily(
                read_table(spark, data_dir, "raw_files"), lake, jdbc_warehouse
            )
        )
        for _ in "12"
    )
    assert {row_count for _, row_count in rerun.values()} == {0}
    for feed in feeds.DAILY_FEEDS:
        assert (
            jdbc_warehouse.read(feed.table, feed.table_schema(spark)).count()
            == first_run[feed.name][1]
        )


def test_missing_landing_area_is_noop(spark, raw, lake, warehouse):
    assert loads.run_daily(read_landing(spark, str(raw)), lake, warehouse).isEmpty()
    assert publish.run_publish(lake, feeds.INDEX, warehouse) is None
    assert not Path(warehouse.root).exists()


def test_retry_completes_run_without_duplicates(spark, raw, lake, warehouse):
    land(raw, "fear_greed/daily/1.json", {"data": {"value": 1}})
    land(raw, "news/daily/1.json", {"feed": [ARTICLE]})
    with pytest.raises(ConnectionError):
        loads.run_daily(
            read_landing(spark, str(raw)), lake, FailingWarehouse(spark, warehouse.root)
        )
    assert collect_statuses(lake.recorded("load_log")) == {"news": ("loaded", 2)}

    loads.run_daily(read_landing(spark, str(raw)), lake, warehouse)

    assert table(spark, warehouse, feeds.FEAR_GREED, "value") == [(1,)]
    assert len(table(spark, warehouse, feeds.NEWS, "url")) == 2
    assert lake.recorded("load_log").count() == 2


def test_rewritten_totals_file_overwrites_snapshot_and_table(
    spark, raw, lake, warehouse
):
    for day, dates in (("2025-01-01", ["a", "b"]), ("2025-01-02", ["b", "c"])):
        land(
            raw,
            "etf/daily/totals.json",
            {"data": [{"date": date} for date in dates]},
            day,
        )
        loads.run_daily(read_landing(spark, str(raw)), lake, warehouse)
    assert table(spark, warehouse, feeds.ETF, "date") == [("b",), ("c",)]
    assert lake.read("etf", "daily", feeds.ETF.lake_schema(spark)).count() == 2


def test_totals_rebuild_uses_latest_file_regardless_of_snapshot_write_order(
    spark, lake, warehouse
):
    files_df = make_landing_df(spark, "etf", [{"date": "old"}], [{"date": "new"}])
    for name in ("1.json", "0.json"):
        loads.load_files(
            files_df.filter(files_df.path == name), feeds.ETF, lake, warehouse
        )
    publish.run_rebuild(lake, feeds.ETF, warehouse)
    assert table(spark, warehouse, feeds.ETF, "date") == [("new",)]


def test_backfill_writes_to_daily_tables_and_rebuild_restores_them(
    spark, raw, lake, warehouse
):
    land(raw, "index/daily/d.json", {"data": {"constituents": [{"id": 1}]}})
    history = [
        {
            "value": 9,
            "update_time": "2025-01-01T00:00:00Z",
            "constituents": [{"id": 2, "name": "n"}],
        }
    ]
    land(raw, "index/history/historical.json", {"data": history})
    land(raw, "index/history/other.json", {"data": history * 2}, "2025-02-01")
    land(
        raw,
        "fear_greed/history/historical.json",
        {"data": [{"timestamp": "86400", "value": 7}]},
    )
    files_df = read_landing(spark, str(raw))
    loads.run_daily(files_df, lake, warehouse)

    assert collect_statuses(loads.run_backfill(files_df, lake, warehouse)) == {
        "index": ("loaded", 1),
        "fear_greed": ("loaded", 1),
    }
    assert table(spark, warehouse, feeds.INDEX, "coin_id") == [(1,), (2,)]
    assert collect_tuples(lake.recorded("incomplete").select("coin_id", "missing")) == [
        (2, "symbol")
    ]
    assert read_exported_lines(lake, "fear_greed/history/quoted") == [
        '"update_time","value","value_classification"',
        '"1970-01-02 00:00:00+00:00","7",""',
    ]

    for _ in range(2):
        publish.run_rebuild(lake, feeds.INDEX, warehouse)
    assert table(spark, warehouse, feeds.INDEX, "coin_id") == [(1,), (2,)]


def test_publishing_is_idempotent_across_jobs(spark, raw, lake, warehouse):
    land(raw, "fear_greed/daily/1.json", {"data": {"value": 1}})
    files_df = read_landing(spark, str(raw))
    steps = (
        lambda: loads.run_daily(files_df, lake, warehouse),
        lambda: publish.run_publish(lake, feeds.FEAR_GREED, warehouse),
        lambda: publish.run_rebuild(lake, feeds.FEAR_GREED, warehouse),
        lambda: loads.run_daily(files_df, lake, warehouse),
    )
    for step in steps:
        step()
        assert table(spark, warehouse, feeds.FEAR_GREED, "value") == [(1,)]


def test_publish_reads_all_files_of_last_written_snapshot(spark, lake, warehouse):
    for name, count in (("z", 2), ("a", 6)):
        lake.write(
            "index",
            "daily",
            spark.range(0, count, 1, 3).selectExpr("id", f"'{name}' AS snapshot_name"),
        )
    for _ in range(2):
        assert publish.run_publish(lake, feeds.INDEX, warehouse) == "a"
    assert table(spark, warehouse, feeds.INDEX, "coin_id") == [
        (coin_id,) for coin_id in range(6)
    ]


def test_rebuild_from_empty_lake_does_not_truncate_table(spark, lake, warehouse):
    warehouse.append(feeds.INDEX.table, spark.range(1).toDF("coin_id"), "first")
    with pytest.raises(FileNotFoundError):
        publish.run_rebuild(lake, feeds.INDEX, warehouse)
    assert table(spark, warehouse, feeds.INDEX, "coin_id") == [(0,)]


def test_ingest_loads_each_file_exactly_once_regardless_of_age_or_restart(
    spark, raw, lake, warehouse
):
    def ingest(target_warehouse) -> list:
        log_df = IncrementalIngest(lake, target_warehouse).run(
            stream_landing(spark, str(raw))
        )
        return sorted(row.status for row in log_df.collect())

    land(raw, "fear_greed/daily/1.json", {"data": {"value": 1}}, "2025-06-01")
    land(raw, "fear_greed/daily/same_body.json", {"data": {"value": 1}}, "2025-06-01")
    with pytest.raises(Exception, match="lost"):
        ingest(FailingWarehouse(spark, warehouse.root))
    land(raw, "fear_greed/daily/bad.json", "{", "2025-06-02")
    assert ingest(warehouse) == ingest(warehouse) == ["loaded", "loaded", "rejected"]

    land(raw, "fear_greed/history/years_old.json", [{"value": 2}], "2019-01-01")
    assert ingest(warehouse) == ["loaded", "loaded", "loaded", "rejected"]
    assert table(spark, warehouse, feeds.FEAR_GREED, "value") == [(1,), (1,), (2,)]
    publish.run_rebuild(lake, feeds.FEAR_GREED, warehouse)
    assert table(spark, warehouse, feeds.FEAR_GREED, "value") == [(1,), (1,), (2,)]


def test_validation_quarantines_rejected_files_but_not_empty_ones(spark, lake):
    results_df = validate_files(
        make_landing_df(spark, "news", {"feed": [ARTICLE]}, {"feed": []}, " <html> "),
        lake,
    )
    assert [row.verdict for row in results_df.orderBy("path").collect()] == [
        "ok",
        "empty",
        "malformed",
    ]
    assert collect_tuples(
        lake.recorded("quarantine").select("path", "reason", "body")
    ) == [("2.json", "malformed", " <html> ")]


def test_finds_files_missed_by_daily_run(spark, raw, lake, warehouse):
    land(raw, "fear_greed/daily/missed.json", {"data": {"value": 1}})
    land(raw, "fear_greed/daily/taken.json", {"data": {"value": 2}}, "2025-01-02")
    files_df = read_landing(spark, str(raw))
    loads.run_daily(files_df, lake, warehouse)
    unloaded_files = find_unloaded_files(
        filter_feed_files(files_df), lake.catalog()
    ).collect()
    assert [(Path(row.path).name, row.status) for row in unloaded_files] == [
        ("missed.json", "missing")
    ]


def test_archive_overwrites_only_dates_with_new_valid_file(spark, tmp_path):
    land(
        tmp_path / "first",
        "etf/daily/1.json",
        {"data": [{"date": "one"}]},
        "2025-01-01",
    )
    land(
        tmp_path / "first",
        "etf/daily/2.json",
        {"data": [{"date": "two"}]},
        "2025-01-02",
    )
    land(tmp_path / "second", "etf/daily/3.json", "{", "2025-01-01T12:00")
    land(tmp_path / "second", "etf/daily/4.json", {"data": []}, "2025-01-02T12:00")
    for batch in ("first", "second"):
        write_archive(
            read_landing(spark, str(tmp_path / batch)), str(tmp_path / "archive")
        )
    archived_df = (
        read_archive(spark, str(tmp_path / "archive"))
        .orderBy("snapshot_date")
        .selectExpr("to_json(payload)")
    )
    assert collect_tuples(archived_df) == [('[{"date":"one"}]',), ("[]",)]


def test_archive_retains_raw_body_only_when_parsing_is_lossy(spark, tmp_path):
    # Synthetic values that cannot be represented as a double or in UTF-8, and similar ones that parse losslessly.
    lossy_values = ["1e999", "-2.5E-400 ", r'"\ud83d"', r'"a\uDE00"']
    lossless_values = ["1e99", '"0x1e999"', r'"\ud83d\ude00"']
    bodies = [
        f'{{"data": [{{"note": {value}}}]}}' for value in lossy_values + lossless_values
    ]
    for day, body in enumerate(bodies, 1):
        land(tmp_path / "raw", f"etf/daily/{day}.json", body, f"2025-01-0{day}")
    write_archive(read_landing(spark, str(tmp_path / "raw")), str(tmp_path / "archive"))
    archived_df = (
        read_archive(spark, str(tmp_path / "archive"))
        .filter("payload IS NOT NULL")
        .orderBy("snapshot_date")
    )
    assert [row.body for row in archived_df.collect()] == bodies[
        : len(lossy_values)
    ] + [None] * len(lossless_values)
