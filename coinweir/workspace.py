"""Durable storage for intermediate results, shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="coinweir-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = Path(temp_dir).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory under the shared directory and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, label)
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics, which keeps size estimates from compounding in iterative self-joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
