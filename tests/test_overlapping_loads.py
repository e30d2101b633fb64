"""Tests for full loads, daily runs, backfills and ingest sharing a persistent lake and warehouse, on synthetic files."""

import csv
from functools import partial
from pathlib import Path
from threading import Barrier, BrokenBarrierError

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coinweir.concurrency import run_concurrently
from coinweir.plans import feeds, loads, publish
from coinweir.plans.status import find_pending_files
from coinweir.quality.files import find_unloaded_files
from coinweir.sinks.lake import Lake
from coinweir.sinks.warehouse import FolderWarehouse, open_warehouse
from coinweir.sources.landing import filter_feed_files, read_landing
from coinweir.streaming.ingest import run_ingest
from coinweir.workspace import get_shared_dir
from tests.builders import make_database_url, land

MOOD = feeds.FEAR_GREED
MOOD_HISTORY = feeds.FEAR_GREED_HISTORY


class LoadEnvironment:
    """A landing area with its lake and warehouse."""

    def __init__(self, spark, root: Path, location: str):
        self.spark, self.raw = spark, root / "raw"
        self.lake = Lake(spark, str(root / "lake"))
        self.warehouse = open_warehouse(spark, location)
        self.spare = FolderWarehouse(spark, str(root / "rebuilt"))

    def land(self, name: str, value: int, day: int = 1) -> None:
        land(
            self.raw,
            f"fear_greed/{name}.json",
            {"data": {"value": value}},
            f"2025-01-{day:02}",
        )

    def files(self):
        return read_landing(self.spark, str(self.raw))

    def run(self, job, *job_args) -> dict[str, tuple]:
        source = str(self.raw) if job is run_ingest else self.files()
        report_df = job(source, *job_args, self.lake, self.warehouse)
        return {
            Path(row.path).stem: (row.status, row.row_count)
            for row in report_df.collect()
        }

    def values(self, feed=MOOD) -> list:
        """Return the sorted values of the table's first column, asserting that a rebuild from the lake matches."""
        publish.run_rebuild(self.lake, feed, self.spare)
        loaded_values, rebuilt_values = (
            sorted(
                row[0]
                for row in warehouse.read(
                    feed.table, feed.table_schema(self.spark)
                ).collect()
            )
            for warehouse in (self.warehouse, self.spare)
        )
        assert loaded_values == rebuilt_values
        return loaded_values


@pytest.fixture
def site(request, spark, tmp_path) -> LoadEnvironment:
    use_database = getattr(request, "param", None) == "database"
    return LoadEnvironment(
        spark,
        tmp_path,
        make_database_url() if use_database else str(tmp_path / "warehouse"),
    )


def stopped(monkeypatch, target, method_name: str, run_job) -> None:
    def raise_interrupted(*args):
        raise InterruptedError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(Exception, match="power cut"):
        patcher.setattr(target, method_name, raise_interrupted)
        run_job()


@pytest.mark.parametrize("site", ["folder", "database"], indirect=True)
def test_daily_run_after_full_load_reports_skipped(site):
    site.land("daily/1", 1, day=1)
    site.land("daily/2", 2, day=3)
    assert site.run(loads.load_all, MOOD) == {"1": ("loaded", 1), "2": ("loaded", 1)}
    assert site.run(loads.run_daily) == {"2": ("skipped", 0)}

    site.land("daily/same body", 2, day=4)
    site.land("daily/late", 3, day=2)
    assert site.run(loads.load_all, MOOD) == {
        "1": ("skipped", 0),
        "2": ("skipped", 0),
        "same body": ("loaded", 1),
        "late": ("loaded", 1),
    }
    assert site.values() == [1, 2, 2, 3]
    assert not list(
        Path(get_shared_dir(site.spark).removeprefix("file:")).glob("rows-*")
    )


def test_jobs_skip_files_already_loaded_by_another_job(site):
    site.land("history/historical", 1)
    site.land("history/other", 2)
    site.run(loads.load_all, MOOD_HISTORY)
    assert site.run(loads.run_backfill) == {"historical": ("skipped", 0)}
    site.land("daily/3", 3)
    assert site.run(run_ingest) == {"other": ("loaded", 1), "3": ("loaded", 1)}
    assert site.run(loads.run_daily) == {"3": ("skipped", 0)}
    assert site.values() == [1, 2, 3]


@pytest.mark.parametrize(
    ("owner", "step"), [(FolderWarehouse, "_note"), (Lake, "record")]
)
@pytest.mark.parametrize(
    "first_run", [(loads.load_all, MOOD), (run_ingest,)], ids=["load", "ingest"]
)
def test_interrupted_run_is_recovered_after_more_files_land(
    site, monkeypatch, owner, step, first_run
):
    site.land("daily/1", 1)
    site.land("daily/50% [x]=y", 2)
    stopped(monkeypatch, owner, step, lambda: site.run(*first_run))
    site.land("daily/3", 3)
    assert site.run(loads.load_all, MOOD)["1"] == (
        ("skipped", 0) if step == "record" else ("loaded", 1)
    )
    assert site.values() == [1, 2, 3]


def test_interrupted_daily_run_resumes_after_newer_file_lands(site, monkeypatch):
    site.land("daily/1", 1)
    stopped(monkeypatch, FolderWarehouse, "append", lambda: site.run(loads.run_daily))
    site.land("daily/2", 2, day=2)
    assert site.run(loads.run_daily) == {"1": ("loaded", 1), "2": ("loaded", 1)}
    assert site.values() == [1, 2] and not site.lake.unfinished()


def test_rerun_reads_only_changed_files(site):
    site.land("daily/1", 1)
    site.run(loads.load_all, MOOD)
    site.land("daily/2", 2, day=2)
    fail_on_reread_df = site.files().withColumn(
        "body",
        F.when(F.col("path").endswith("1.json"), F.raise_error("opened")).otherwise(
            F.col("body")
        ),
    )
    loads.load_all(fail_on_reread_df, MOOD, site.lake, site.warehouse).collect()
    assert site.values() == [1, 2]


def test_totals_are_not_overwritten_by_empty_malformed_or_older_file(site):
    for day, content in enumerate(
        [[{"date": "first"}], [{"date": "second"}], [], "{"], 2
    ):
        land(site.raw, "etf/daily/totals.json", content, f"2025-01-0{day}")
        site.run(loads.run_daily)
    land(site.raw, "etf/daily/older.json", [{"date": "older"}], "2025-01-01")
    assert site.run(loads.load_all, feeds.ETF) == {
        "totals": ("rejected", 0),
        "older": ("skipped", 0),
    }
    assert site.values(feeds.ETF) == ["second"]


def test_only_file_landed_after_ingest_is_unloaded_and_pending(site):
    for i in range(3):
        site.land(f"daily/{i}", i)
    site.run(run_ingest)
    site.land("daily/fourth", 4)
    files_df = filter_feed_files(site.files())
    for report_df in (
        find_unloaded_files(files_df, site.lake.catalog()),
        find_pending_files(files_df, site.lake, site.warehouse),
    ):
        assert [Path(row.path).name for row in report_df.collect()] == ["fourth.json"]


def test_rebuild_excludes_partially_written_file(site):
    site.land("daily/1", 1)
    site.run(loads.run_daily)
    partial_file_exprs = (
        "7L AS value",
        "'id' AS file_id",
        "'2.json' AS file_name",
        "2L AS file_rows",
        "'2' AS snapshot_name",
    )
    site.lake.write(
        "fear_greed", "daily", site.spark.range(1).selectExpr(*partial_file_exprs)
    )
    assert site.values() == [1]


def test_load_fails_after_interrupted_rebuild(site, monkeypatch):
    site.land("daily/1", 1)
    site.run(loads.run_daily)
    stopped(
        monkeypatch,
        FolderWarehouse,
        "_note",
        lambda: publish.run_rebuild(site.lake, MOOD, site.warehouse),
    )
    with pytest.raises(RuntimeError, match="run it again"):
        site.run(loads.run_daily)


def test_latest_news_rows_overwrite_configured_csv_path(site, tmp_path):
    site.lake = Lake(site.spark, site.lake.root, news_csv=str(tmp_path / "news"))
    for name, job in (
        ("history/historical", loads.run_backfill),
        ("daily/1", run_ingest),
    ):
        land(site.raw, f"news/{name}.json", {"feed": [{"url": name, "topics": [{}]}]})
        site.run(job)
        readers = [
            csv.DictReader(part.read_text().split())
            for part in (tmp_path / "news").glob("*.csv")
        ]
        assert [record["url"] for reader in readers for record in reader] == [name]


def test_concurrent_news_loads_serialize_writes_to_csv_path(
    site, tmp_path, monkeypatch
):
    site.lake = Lake(site.spark, site.lake.root, news_csv=str(tmp_path / "news"))
    names = ["daily/1", "history/historical"]
    write_barrier = Barrier(2)
    original_write = DataFrameWriter.csv
    for name in names:
        land(site.raw, f"news/{name}.json", {"feed": [{"title": name, "topics": [{}]}]})

    def write_with_overlap_check(writer, path):
        if path == site.lake.news_csv:
            with pytest.raises(BrokenBarrierError):
                write_barrier.wait(timeout=5)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", write_with_overlap_check)
    run_concurrently(
        site.spark,
        [partial(site.run, job) for job in (loads.run_daily, loads.run_backfill)],
    )

    readers = [
        csv.DictReader(part.read_text().split())
        for part in (tmp_path / "news").glob("*.csv")
    ]
    assert [record["title"] for reader in readers for record in reader] in (
        [name] for name in names
    )
    assert site.values(feeds.NEWS) == names


def test_get_completed_files_uses_one_shuffle_and_no_broadcast(site, capsys):
    site.land("daily/1", 1)
    land(site.raw, "fear_greed/daily/bad.json", "{")
    site.run(loads.load_all, MOOD)
    for warehouse, expected_statuses in (
        (site.warehouse, ["loaded", "rejected"]),
        (site.spare, ["rejected"]),
    ):
        completed_df = loads.get_completed_files(MOOD, site.lake, warehouse)
        completed_df.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "Broadcast" not in plan
        assert sorted(row.status for row in completed_df.collect()) == expected_statuses
