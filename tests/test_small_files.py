"""Tests for lakes with many small snapshots, written and read inside Spark tasks. All test files are synthetic."""

from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coinweir import folders
from coinweir.plans import feeds, loads, publish
from coinweir.sinks.lake import LINEAGE_COLUMN_TYPES, Lake
from coinweir.sinks.warehouse import FolderWarehouse
from tests.builders import make_landing_df
from tests.compare import collect_tuples


def count_files_per_snapshot(lake: Lake, feed: str) -> dict[str, int]:
    return {
        path.name: len(list(path.iterdir()))
        for path in Path(lake.root, feed, "daily").glob("snapshot_name=*")
    }


def expected_single_file_counts(num_snapshots: int) -> dict[str, int]:
    return {f"snapshot_name={index}": 1 for index in range(num_snapshots)}


def stored(lake: Lake, feed: feeds.Feed, *columns: str) -> list[tuple]:
    df = lake.read(feed.name, feed.folder, feed.lake_schema(lake.spark))
    return sorted(collect_tuples(df.select("snapshot_name", *columns)))


def test_snapshots_written_by_tasks_match_spark_writer_output(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    setting("spark.sql.parquet.outputTimestampType", "INT96")
    df = spark.range(0, 36, 1, 2).selectExpr(
        "timestamp_micros((id - 20) * 1000000000000001) AS time",
        "if(id % 5 = 0, NULL, named_struct('tags', if(id % 7 = 0, NULL, array(string(id), NULL)))) AS nested",
        "array('b 50%+[x]=y', 'a/b:#?*{}^%41', '007', '..', '', NULL)[int(id % 6)] AS snapshot_name",
    )
    task_writer_lake, spark_writer_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("by tasks", "by spark")
    )
    task_writer_lake.write("coins", "daily", df, many=True)
    with monkeypatch.context() as patched:
        patched.setattr(folders, "mounted_path", lambda *_: None)
        spark_writer_lake.write("coins", "daily", df, many=True)

    assert (
        count_files_per_snapshot(task_writer_lake, "coins").keys()
        == count_files_per_snapshot(spark_writer_lake, "coins").keys()
    )
    expected_df = df.selectExpr(
        "time",
        "nested",
        "double(NULL) AS absent",
        "nullif(snapshot_name, '') AS snapshot_name",
    )
    for lake in (task_writer_lake, spark_writer_lake):
        Path(lake.root, "coins/daily/snapshot_name=007/.part-unfinished").write_text(
            "PAR1"
        )
        for read in (lake.read, lake.read_all):
            actual_df = read("coins", "daily", expected_df.schema).drop(
                *LINEAGE_COLUMN_TYPES
            )
            assert sorted(
                collect_tuples(actual_df), key=itemgetter(0)
            ) == collect_tuples(expected_df.orderBy("time"))


def test_reading_corrupt_snapshot_raises(spark, lake):
    lake.write(
        "index", "daily", spark.sql("SELECT 1L AS id, 'a' AS snapshot_name"), many=True
    )
    Path(lake.root, "index/daily/snapshot_name=a/part-damaged.parquet").write_text(
        "PAR1"
    )
    with pytest.raises(Exception, match="Parquet"):
        lake.read_all("index", "daily", feeds.INDEX.lake_schema(spark)).count()


def test_rebuild_does_not_rescan_snapshots_on_each_pass(spark, lake, warehouse):
    class NoRescanWarehouse(FolderWarehouse):
        def replace(self, table, df, files=None):
            assert not [
                path
                for path in df.inputFiles() + files.inputFiles()
                if "snapshot_name=" in path
            ]
            super().replace(table, df, files)

    loads.load_all(
        make_landing_df(spark, "fear_greed", *[{"value": 1}] * 5),
        feeds.FEAR_GREED,
        lake,
        warehouse,
    )
    publish.run_rebuild(
        lake, feeds.FEAR_GREED, NoRescanWarehouse(spark, warehouse.root)
    )
    assert count_files_per_snapshot(lake, "fear_greed") == expected_single_file_counts(
        5
    )
    assert stored(lake, feeds.FEAR_GREED, "value") == [(name, 1) for name in "01234"]
    assert (
        collect_tuples(
            warehouse.read("fear_greed", feeds.FEAR_GREED.table_schema(spark)).select(
                "value"
            )
        )
        == [(1,)] * 5
    )
    assert warehouse.published("fear_greed").count() == 5


def test_full_news_load_writes_one_file_per_stem(spark, lake, warehouse):
    pages = [
        {"feed": [{"url": url, "topics": [{"topic": "t"}], "ticker_sentiment": [{}]}]}
        for url in "ab"
    ]
    loads.load_all(
        make_landing_df(spark, "news", *pages, {"feed": []}),
        feeds.NEWS,
        lake,
        warehouse,
    )
    assert count_files_per_snapshot(lake, "news") == expected_single_file_counts(2)
    assert stored(lake, feeds.NEWS, "url", "type") == [
        ("0", "a", "ticker"),
        ("0", "a", "topic"),
        ("1", "b", "ticker"),
        ("1", "b", "topic"),
    ]


def test_index_snapshot_is_one_file_across_arrow_batches(
    spark, lake, warehouse, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    payload = {
        "data": {
            "value_24h_percentage_change": 2.5,
            "constituents": [{"id": coin_id} for coin_id in range(7)],
        }
    }
    loads.load_all(
        make_landing_df(spark, "index", payload, payload), feeds.INDEX, lake, warehouse
    )
    assert count_files_per_snapshot(lake, "index") == expected_single_file_counts(2)
    expected = [(name, coin_id, 2.5) for name in "01" for coin_id in range(7)]
    assert stored(lake, feeds.INDEX, "id", "percent_change_24h") == expected


def test_full_index_load_writes_to_lake_without_sorting(
    spark, lake, warehouse, monkeypatch
):
    payloads = [
        {"data": {"constituents": [{"id": coin_id}, {"id": coin_id + 10}]}}
        for coin_id in range(3)
    ]
    paths = {"0.json": "a/same.json", "1.json": "other.json", "2.json": "b/same.json"}
    landing_df = (
        make_landing_df(spark, "index", *payloads)
        .replace(paths, subset="path")
        .coalesce(1)
    )
    plans = []
    original_map_in_arrow = type(landing_df).mapInArrow

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(landing_df), "mapInArrow", capture_plan)
    loads.load_files(landing_df, feeds.INDEX, lake, warehouse)
    assert len(plans) == 1 and "Sort" not in plans[0]
    expected = [
        ("other", 1),
        ("other", 11),
        ("same", 0),
        ("same", 2),
        ("same", 10),
        ("same", 12),
    ]
    assert stored(lake, feeds.INDEX, "id") == expected


def test_coin_snapshot_is_one_file_and_preserves_nested_fields(spark, lake, warehouse):
    token = {
        "tag-names": ["A", None],
        "urls": {"chat": []},
        "contract_address": [{"platform": {"coin": {"id": "7"}}}],
    }
    landing_df = make_landing_df(
        spark, "coins", {"data": {"1": token}}, {"data": {"2": {"id": 2}}}
    )
    loads.load_all(landing_df, feeds.COINS, lake, warehouse)
    assert count_files_per_snapshot(lake, "coins") == expected_single_file_counts(2)
    assert stored(
        lake, feeds.COINS, "tag-names", "urls.chat", "contract_address.platform.coin.id"
    ) == [
        ("0", ["A", None], [], ["7"]),
        ("1", None, None, None),
    ]


def test_only_large_coin_snapshots_use_dictionary_encoding_and_string_stats(
    spark, lake, warehouse, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    token = {"name": "A", "date_added": "2020-01-01T00:00:00Z", "urls": {"chat": ["c"]}}
    sizes = {"0": 3, "1": 300}
    payloads = [
        {"data": {coin_id: {"id": coin_id, **token} for coin_id in range(size)}}
        for size in sizes.values()
    ]
    loads.load_all(
        make_landing_df(spark, "coins", *payloads), feeds.COINS, lake, warehouse
    )
    for name, is_large in (("0", False), ("1", True)):
        [part_file] = Path(lake.root, f"coins/daily/snapshot_name={name}").iterdir()
        row_group = pq.read_metadata(part_file).row_group(0)
        columns = {
            column.path_in_schema: column
            for column in map(row_group.column, range(row_group.num_columns))
        }
        assert (
            columns["name"].has_dictionary_page
            == columns["name"].is_stats_set
            == is_large
        )
        assert columns["id"].is_stats_set and columns["date_added"].is_stats_set
    expected = [
        (name, coin_id, "A", ["c"])
        for name, size in sizes.items()
        for coin_id in range(size)
    ]
    assert stored(lake, feeds.COINS, "id", "name", "urls.chat") == expected


def test_reload_adds_one_file_per_new_stem_and_keeps_existing_files(
    spark, lake, warehouse
):
    readings = [{"value": value} for value in range(4)]
    loads.load_all(
        make_landing_df(spark, "fear_greed", *readings[:2]),
        feeds.FEAR_GREED,
        lake,
        warehouse,
    )
    existing_files = list(Path(lake.root).glob("fear_greed/daily/*/*"))
    loads.load_all(
        make_landing_df(spark, "fear_greed", *readings),
        feeds.FEAR_GREED,
        lake,
        warehouse,
    )
    assert count_files_per_snapshot(lake, "fear_greed") == expected_single_file_counts(
        4
    )
    assert all(path.exists() for path in existing_files)
    assert stored(lake, feeds.FEAR_GREED, "value") == [
        (str(value), value) for value in range(4)
    ]
