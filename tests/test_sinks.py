import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinweir.plans.queries import warehouse_rebuild_from_lake
from coinweir.plans.sql import WAREHOUSE_REBUILD_FROM_LAKE
from coinweir.sinks import exports
from coinweir.sinks.jdbc import JdbcWarehouse
from coinweir.sinks.keyed_table import KeyedTable
from coinweir.sinks.lake import with_snapshot_date, repartition_and_write_snapshots
from coinweir.sinks.queries import warehouse_append
from coinweir.sinks.sql import WAREHOUSE_APPEND
from coinweir.sinks.warehouse import open_warehouse
from tests.awkward import TEXTS
from tests.builders import at, make_database_url, make_df
from tests.compare import assert_results_equal, to_multiset, run_sql, collect_tuples


def inject_task_failure(df):
    """Return a DataFrame that fails any task processing a row with id >= 9."""
    return df.withColumn(
        "id", F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error("stopped"))
    )


def read_records(folder: Path) -> list[tuple]:
    records = []
    for part_file in folder.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += list(map(tuple, csv.reader(csv_file)))[1:]
    return records


@pytest.fixture(params=["folder", "database"])
def any_warehouse(request, spark, tmp_path):
    return open_warehouse(
        spark,
        str(tmp_path) if request.param == "folder" else make_database_url(),
        table_names={"t": "renamed"},
    )


def test_append_keeps_duplicate_rows_but_skips_repeated_load_id(spark, any_warehouse):
    df = spark.range(3)
    assert any_warehouse.read("t", df.schema).isEmpty()
    for load_id in ("first", "second", "second"):
        any_warehouse.append("t", df, load_id)
    assert any_warehouse.read("t", df.schema).count() == 6


def test_replace_overwrites_existing_rows(spark, any_warehouse):
    df = spark.range(3)
    any_warehouse.append("t", df, "first")
    any_warehouse.replace("t", spark.range(5, 7))
    any_warehouse.append("t", spark.range(1), "second")
    assert sorted(collect_tuples(any_warehouse.read("t", df.schema))) == [
        (0,),
        (5,),
        (6,),
    ]


def test_table_tracks_currently_published_files(spark, any_warehouse):
    df = spark.range(3)
    old_files_df, new_files_df = (
        spark.range(40).selectExpr(f"concat('{name}', id) AS file_id")
        for name in ("gone", "kept")
    )
    assert any_warehouse.published("t").isEmpty()
    any_warehouse.append("t", df, "first", old_files_df)
    any_warehouse.append("other", df, "first", old_files_df)
    assert to_multiset(any_warehouse.published("t")) == to_multiset(old_files_df)
    any_warehouse.replace("t", df, new_files_df)
    assert to_multiset(any_warehouse.published("t")) == to_multiset(new_files_df)
    assert not any_warehouse.has_load("t", "first")
    assert to_multiset(any_warehouse.read("t", df.schema)) == to_multiset(df)


@pytest.mark.parametrize("value", ["id", "id / 7", "timestamp_seconds(id * 1000)"])
def test_partitioned_jdbc_read_returns_all_rows(spark, value):
    warehouse = JdbcWarehouse(spark, make_database_url())
    df = spark.range(-50, 500).selectExpr(f"if(id = 0, NULL, {value}) AS value")
    warehouse.replace("t", df)
    stored_df = warehouse.read("t", df.schema)
    assert to_multiset(stored_df) == to_multiset(df)
    assert stored_df.select(F.spark_partition_id()).distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_database_error_is_not_treated_as_empty_table(spark):
    with pytest.raises(Exception, match="Syntax error"):
        JdbcWarehouse(spark, make_database_url(), table_names={"t": "select"}).read(
            "t", spark.range(1).schema
        )


def test_failed_write_commits_no_rows(spark, any_warehouse):
    df = spark.range(0, 10, 1, 5)
    any_warehouse.append("t", spark.range(1), "first")
    with pytest.raises(Exception, match="stopped"):
        any_warehouse.append("t", inject_task_failure(df), "second")
    assert any_warehouse.read("t", df.schema).count() == 1
    any_warehouse.append("t", df, "second")
    assert any_warehouse.read("t", df.schema).count() == 11
    with pytest.raises(Exception, match="stopped"):
        any_warehouse.replace("t", inject_task_failure(df))
    any_warehouse.replace("t", df)
    assert any_warehouse.read("t", df.schema).count() == 10


def test_failed_replace_leaves_table_unchanged(spark, any_warehouse):
    df = spark.range(0, 10, 1, 5)
    any_warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        any_warehouse.replace("t", inject_task_failure(df))
    assert any_warehouse.read("t", df.schema).count() == 2
    for replacement_df in (df, df.limit(0)):
        any_warehouse.replace("t", replacement_df)
        assert to_multiset(any_warehouse.read("t", df.schema)) == to_multiset(
            replacement_df
        )


def test_duplicates_staged_by_task_retry_are_not_published(spark):
    pending_retries = [True]

    class DuplicateOnceWarehouse(JdbcWarehouse):
        def _create(self, df, table):
            super()._create(df, table)
            if table != "t" and pending_retries and pending_retries.pop():
                df.limit(2).write.jdbc(self.url, table, "append")

    warehouse = DuplicateOnceWarehouse(spark, make_database_url())
    df = spark.range(5)
    warehouse.append("t", df, "first")
    assert not pending_retries
    assert to_multiset(warehouse.read("t", df.schema)) == to_multiset(df)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (warehouse_append, WAREHOUSE_APPEND),
        (warehouse_rebuild_from_lake, WAREHOUSE_REBUILD_FROM_LAKE),
    ],
    ids=["append", "replace"],
)
def test_tables_round_trip_through_jdbc(spark, data_dir, query, sql):
    assert_results_equal(
        query(spark, data_dir, JdbcWarehouse(spark, make_database_url())),
        run_sql(sql, data_dir),
    )


def test_append_tolerates_different_column_case_and_order(spark):
    warehouse = JdbcWarehouse(spark, make_database_url())
    df = spark.range(1).selectExpr("id", "7 AS netInflow")
    spark.range(5, 6).selectExpr("0 AS NETINFLOW", "id AS ID").write.jdbc(
        warehouse.url, "t"
    )
    warehouse.append("t", df, "first")
    assert sorted(collect_tuples(warehouse.read("t", df.schema))) == [(0, 7), (5, 0)]


def test_repr_omits_credentials(spark):
    # Dummy password used only in this test.
    assert "hunter2" not in repr(
        JdbcWarehouse(spark, "jdbc:x://host?password=hunter2", {"password": "hunter2"})
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a ,"\\\r\n\t#é\ufeff\x00'), min_size=100))
def test_csv_round_trips_arbitrary_text_with_spark_and_other_readers(
    spark, tmp_path_factory, texts
):
    rows = [(text, "x", text) for text in [*texts, *TEXTS, "long " * 20_000]]
    df = make_df(spark, "first string, middle string, last string", rows)
    folder = tmp_path_factory.mktemp("csv")
    expected_records = to_multiset([tuple(cell or "" for cell in row) for row in rows])

    exports.write_csv(df, str(folder))
    assert to_multiset(read_records(folder)) == expected_records
    assert to_multiset(exports.read_csv(spark, str(folder), df.schema)) == to_multiset(
        [tuple(cell or None for cell in row) for row in rows]
    )

    exports.write_quoted_csv(df, str(folder))
    assert to_multiset(read_records(folder)) == expected_records
    lines = [
        (",".join('"' + cell.replace('"', '""') + '"' for cell in cells),)
        for cells in expected_records.elements()
    ]
    assert to_multiset(exports.read_quoted_records(spark, str(folder))) == to_multiset(
        lines
    )


def test_plain_csv_quotes_only_where_needed(spark, tmp_path):
    exports.write_csv(
        make_df(
            spark, "a string, b string, c string, d string", [("x y", None, "", 'q"')]
        ).coalesce(1),
        str(tmp_path),
    )
    assert next(tmp_path.glob("*.csv")).read_text() == 'a,b,c,d\nx y,,,"q"""\n'


def test_ragged_csv_writes_one_unpadded_line_per_row(spark, tmp_path):
    rows = [
        (1, ["-1,012.5", 'a "b"', ""]),
        (2, ["two\r\nlines"]),
        (3, [None]),
        (4, ["x"] * 50_000),
    ]
    exports.write_ragged_csv(
        make_df(spark, "row_no int, cells array<string>", rows), str(tmp_path)
    )
    lines = sorted(
        line
        for part_file in tmp_path.glob("part-*")
        for line in part_file.read_text().splitlines()
    )
    assert lines == [
        '1,"-1,012.5","a ""b""",',
        "2,two lines",
        "3,",
        "4" + ",x" * 50_000,
    ]


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").exists()


def test_rewriting_snapshot_overwrites_only_its_partition(spark, tmp_path):
    schema = "name string, fetched_at timestamp"
    first_run = [
        ("a", at("2025-01-01T23:59")),
        ("b", at("2025-01-02T00:00")),
        ("c", at("2025-01-02T09:00")),
    ]
    for run in (first_run, [("d", at("2025-01-02T10:00"))]):
        repartition_and_write_snapshots(
            with_snapshot_date(make_df(spark, schema, run)),
            str(tmp_path),
            "snapshot_date",
        )
    stored_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "name", "string(snapshot_date)"
    )
    assert sorted(collect_tuples(stored_df)) == [
        ("a", "2025-01-01"),
        ("d", "2025-01-02"),
    ]


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], compact_after=3
    )
    expected, history = {}, []
    for version in range(5):
        upserts = {version: version, version + 1: None, None: version}
        table.commit(
            version,
            make_df(spark, table.schema, list(upserts.items())),
            make_df(spark, "id bigint", [(version - 2,)]),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != version - 2
        }
        history.append(to_multiset(list(expected.items())))
    assert [
        to_multiset(table.read(before=version + 1)) for version in range(5)
    ] == history
    assert collect_tuples(
        table.read(matching=make_df(spark, "id bigint", [(0,), (3,)]))
    ) == [(3, 3)]
    assert [
        int(Path(folder).name.split("=")[1].split("-")[0])
        for folder in table.superseded()
    ] == [0, 1, 2, 3]


def test_untouched_partitions_are_not_read_or_rewritten_across_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, value int",
        ["id"],
        "id DIV 100",
        compact_after=2,
    )
    table.commit(0, spark.range(299, -1, -1).withColumn("value", F.lit(0)))
    untouched_files = {
        file: file.read_bytes() for file in tmp_path.glob("part=[02]/*/*.parquet")
    }
    assert [
        pq.ParquetFile(file).read()["id"].to_pylist()[:2]
        for file in sorted(untouched_files)
    ] == [[0, 1], [200, 201]]
    # Corrupt these files so that any attempt to read them fails.
    for file in untouched_files:
        file.write_text("unreadable")

    for version in range(1, 4):
        stored_df = table.read(before=version, matching=spark.range(150, 152))
        table.commit(version, stored_df.withColumn("value", F.col("value") + 1))

    assert [folder.parent.name for folder in tmp_path.glob("*/*-full")] == ["part=1"]
    assert set(tmp_path.glob("part=[02]/*/*.parquet")) == set(untouched_files)
    for file, content in untouched_files.items():
        file.write_bytes(content)
    assert to_multiset(table.read()) == to_multiset(
        [(key, 3 * (key in (150, 151))) for key in range(300)]
    )
    assert to_multiset(table.read(matching=spark.range(400))) == to_multiset(
        table.read()
    )
    with pytest.raises(ValueError, match="isn't partitioned by"):
        KeyedTable(spark, table.root, table.schema, table.keys, "id DIV 10").read()


def test_keyed_table_ignores_failed_and_duplicate_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.commit(0, spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.commit(1, inject_task_failure(spark.range(0, 10, 1, 5)))
    table.commit(0, spark.range(50))
    assert (table.read().count(), table.next_version()) == (2, 1)
    table.commit(1, spark.range(10))
    assert table.read().count() == 10
