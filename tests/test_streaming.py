"""Test the streaming jobs on out-of-order rows across several micro-batches, with a restart and a replayed batch."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from coinweir.sources.tables import stream_table
from coinweir.streaming import sql
from coinweir.streaming.market import IndexMoodJoin, LatestCoinWeights, MoodAlerts
from coinweir.streaming.news import HourlySentiment, NewsBursts, NewsDeduplication
from tests.awkward import generate_edge_case_tables
from tests.builders import append_part_file, at, make_df, with_fetch_metadata
from tests.compare import assert_results_equal, to_multiset, run_sql, collect_tuples

EDGE_CASE_TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(autouse=True)
def few_state_partitions(setting):
    setting("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail once, after the second batch's output is written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failing_batch_ids = [1]

    def patched_foreach_batch(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                failing_batch_ids.clear()
                raise InterruptedError("stopped")

        return original_foreach_batch(writer, process_and_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def catch_up(spark, folder: Path, job_type, *tables: str):
    streams = (
        stream_table(spark, str(folder), name, files_per_batch=1) for name in tables
    )
    return job_type(spark, str(folder / "job")).run(*streams)


def run_incrementally(spark, folder: Path, job_type, *tables: str):
    for part_index in range(3):
        for name in tables:
            append_part_file(folder, name, EDGE_CASE_TABLES[name][part_index::3])
        if part_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped"):
                catch_up(spark, folder, job_type, *tables)
    return catch_up(spark, folder, job_type, *tables)


@pytest.mark.parametrize(
    ("job_type", "tables", "expected"),
    [
        pytest.param(
            HourlySentiment,
            ["news_articles"],
            sql.STREAM_TICKER_HOURLY_SENTIMENT,
            id="hourly",
        ),
        pytest.param(
            NewsBursts, ["news_articles"], sql.STREAM_NEWS_BURSTS, id="bursts"
        ),
        pytest.param(
            MoodAlerts,
            ["fear_greed_readings"],
            sql.STREAM_FEAR_GREED_ALERTS,
            id="alerts",
        ),
        pytest.param(
            LatestCoinWeights,
            ["index_snapshots"],
            sql.STREAM_LATEST_COIN_WEIGHTS,
            id="weights",
        ),
        pytest.param(
            IndexMoodJoin,
            ["index_snapshots", "fear_greed_readings"],
            sql.STREAM_INDEX_MOOD_JOIN,
            id="join",
        ),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, tmp_path, stop_after_second_batch, job_type, tables, expected
):
    assert_results_equal(
        run_incrementally(spark, tmp_path, job_type, *tables),
        run_sql(expected, tmp_path),
    )


def test_deduplication_emits_one_input_record_per_url(
    spark, tmp_path, stop_after_second_batch
):
    emitted_rows = to_multiset(
        run_incrementally(spark, tmp_path, NewsDeduplication, "news_articles")
    )
    candidate_rows = to_multiset(run_sql(sql.ARTICLE_COPIES, tmp_path))
    assert sorted(row[0] for row in emitted_rows.elements()) == sorted(
        {row[0] for row in candidate_rows}
    )
    assert set(emitted_rows) <= set(candidate_rows)
    quarantined_df = spark.read.parquet(str(tmp_path / "job" / "set_aside"))
    assert quarantined_df.count() == sum(
        row["url"] is None for row in EDGE_CASE_TABLES["news_articles"]
    )

    append_part_file(
        tmp_path,
        "news_articles",
        [
            {**row, "fetch_id": -1, "title": "revised"}
            for row in EDGE_CASE_TABLES["news_articles"]
        ],
    )
    assert (
        to_multiset(catch_up(spark, tmp_path, NewsDeduplication, "news_articles"))
        == emitted_rows
    )


def make_mention(url: str | None, time_published: str) -> dict:
    return {
        "url": url,
        "time_published": time_published,
        "ticker_sentiment": [{"ticker": "X"}],
    }


def test_rows_fetched_over_two_days_late_are_quarantined_with_reason(spark, tmp_path):
    rows = (
        make_mention("a", "20250108T000000"),
        make_mention("b", "20250107T235959"),
        make_mention(None, "20250110T000000"),
        make_mention("d", "?"),
    )
    append_part_file(
        tmp_path,
        "news_articles",
        with_fetch_metadata(*rows, fetched_at="2025-01-10T00:00"),
    )
    assert collect_tuples(
        catch_up(spark, tmp_path, HourlySentiment, "news_articles")
    ) == [("X", at("2025-01-08"), 1, None, None, None)]
    quarantined_df = spark.read.parquet(str(tmp_path / "job" / "set_aside")).select(
        "url", "reason"
    )
    assert dict(collect_tuples(quarantined_df)) == {
        "b": "late",
        None: "no_url",
        "d": "unreadable_time",
    }


def test_path_with_glob_characters_streams_each_row_once(spark, tmp_path):
    for _ in range(2):
        append_part_file(
            tmp_path / "tables [new]",
            "news_articles",
            with_fetch_metadata(make_mention(None, "?")),
        )
    news_stream = stream_table(spark, f"{tmp_path}/tables [new]", "news_articles")
    NewsDeduplication(spark, str(tmp_path / "job")).run(news_stream)
    assert spark.read.parquet(str(tmp_path / "job" / "set_aside")).count() == 2


def test_running_job_picks_up_new_files(spark, tmp_path):
    job = NewsDeduplication(spark, str(tmp_path / "job"))
    append_part_file(tmp_path, "news_articles", [])
    queries = job.start(
        stream_table(spark, str(tmp_path), "news_articles"), every="200 milliseconds"
    )
    try:
        for urls, expected_count in (("ab", 2), ("bc", 3)):
            df = make_df(
                spark,
                "news_articles",
                with_fetch_metadata(
                    *(make_mention(url, "20250101T000000") for url in urls)
                ),
            )
            df.write.mode("append").parquet(str(tmp_path / "news_articles.parquet"))
            # Wait twice: a file listing that started before the write may satisfy the first wait.
            for query in queries * 2:
                query.processAllAvailable()
            assert job.read().count() == expected_count
    finally:
        for query in queries:
            query.stop()


def test_late_mention_merges_two_sessions(spark, tmp_path):
    append_part_file(
        tmp_path,
        "news_articles",
        with_fetch_metadata(
            make_mention("a", "20250101T000000"), make_mention("c", "20250101T020000")
        ),
    )
    assert catch_up(spark, tmp_path, NewsBursts, "news_articles").isEmpty()
    append_part_file(
        tmp_path,
        "news_articles",
        with_fetch_metadata(make_mention("b", "20250101T010000")),
    )
    assert collect_tuples(catch_up(spark, tmp_path, NewsBursts, "news_articles")) == [
        ("X", at("2025-01-01"), at("2025-01-01T02:00"), 3)
    ]


def test_multi_day_burst_accepts_late_mentions_at_any_point(spark, tmp_path):
    hourly_mentions = [
        make_mention("a", f"202501{day:02}T{hour:02}0000")
        for day in range(1, 21)
        for hour in range(24)
    ]
    for batch in (
        hourly_mentions[:30],
        hourly_mentions[31:],
        [make_mention("b", "20250112T000000")],
        hourly_mentions[30:31],
    ):
        append_part_file(tmp_path, "news_articles", with_fetch_metadata(*batch))
    assert collect_tuples(catch_up(spark, tmp_path, NewsBursts, "news_articles")) == [
        ("X", at("2025-01-01"), at("2025-01-20T23:00"), 481)
    ]


def test_late_reading_retracts_alert_for_later_day(spark, tmp_path):
    def ingest_and_get_alerts(*readings: tuple[int, int]) -> list:
        rows = (
            {"update_time": f"202501{day:02}T000000", "value": value}
            for day, value in readings
        )
        append_part_file(tmp_path, "fear_greed_readings", with_fetch_metadata(*rows))
        return collect_tuples(
            catch_up(spark, tmp_path, MoodAlerts, "fear_greed_readings").select(
                "alert_time", "previous_value"
            )
        )

    assert ingest_and_get_alerts((1, 10), (20, 90)) == [(at("2025-01-20"), 10)]
    assert ingest_and_get_alerts((5, 85)) == [(at("2025-01-05"), 10)]


def test_late_reading_replaces_unmatched_join_row(spark, tmp_path):
    tables = "index_snapshots", "fear_greed_readings"
    append_part_file(
        tmp_path,
        "index_snapshots",
        with_fetch_metadata({"last_update": "20250101T001000"}),
    )
    append_part_file(
        tmp_path,
        "fear_greed_readings",
        with_fetch_metadata({"update_time": "20241231T231000", "value": 1}),
    )
    assert collect_tuples(
        catch_up(spark, tmp_path, IndexMoodJoin, *tables).select("fear_greed")
    ) == [(None,)]
    append_part_file(
        tmp_path,
        "fear_greed_readings",
        with_fetch_metadata({"update_time": "20241231T231001", "value": 2}),
    )
    assert collect_tuples(
        catch_up(spark, tmp_path, IndexMoodJoin, *tables).select("fear_greed")
    ) == [(2,)]
