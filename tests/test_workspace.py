"""Test checkpoint directory configuration and job recovery after executor loss."""

from unittest.mock import Mock

import pytest

from coinweir import workspace
from coinweir.plans import queries, sql
from coinweir.sinks.lake import Lake
from coinweir.streaming.job import StreamJob
from coinweir.streaming.queries import stream_news_bursts
from coinweir.streaming.sql import STREAM_NEWS_BURSTS
from tests.compare import assert_results_equal, run_sql


def make_mock_session(master: str, **settings: str) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_path(session, "edges").startswith(
        "hdfs:///shared/edges-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert workspace.get_shared_dir(make_mock_session("local[2]")).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_mock_session("yarn"))


def test_load_recovers_from_executor_loss_between_lake_and_warehouse_writes(
    spark, awkward_dir, monkeypatch
):
    original_write = Lake.write

    def write_with_executor_loss(*args):
        original_write(*args)
        simulate_executor_loss(spark)

    monkeypatch.setattr(Lake, "write", write_with_executor_loss)
    assert_results_equal(
        queries.index_load(spark, awkward_dir), run_sql(sql.INDEX_LOAD, awkward_dir)
    )


def test_stateful_stage_returns_same_rows_when_recomputed(
    spark, awkward_dir, monkeypatch
):
    original_hold = StreamJob.hold

    def hold_after_executor_loss(job, batch_df):
        batch_df.count()
        simulate_executor_loss(spark)
        return original_hold(job, batch_df)

    monkeypatch.setattr(StreamJob, "hold", hold_after_executor_loss)
    assert_results_equal(
        stream_news_bursts(spark, awkward_dir), run_sql(STREAM_NEWS_BURSTS, awkward_dir)
    )
