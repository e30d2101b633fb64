"""Helpers for running NumPy and Arrow code on executors over size-bounded batches of text."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 1024**2
# Character-level processing needs about 40 bytes of memory per character.
CHARACTER_SLICE_BYTES = 256 * 1024

_MAX_TASKS = 200_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers() -> None:
    """Cap the Arrow batch size unless already configured, and add this package to the workers' ``PYTHONPATH``.

    Workers use the driver's path to the package, which is sufficient on a single machine. On a cluster,
    install the package or ship it with ``--py-files``.
    """
    spark = SparkSession.active()
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF,
        spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) or str(2 * SLICE_BYTES),
    )
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def choose_num_partitions(df: DataFrame, num_groups: int) -> int:
    """Choose a partition count for ``num_groups`` groups that are small but expensive to process."""
    return min(
        max(num_groups, 2 * df.sparkSession.sparkContext.defaultParallelism), _MAX_TASKS
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group items into contiguous slices whose sizes sum to about ``target_size``. Items are never split."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    split_points = np.flatnonzero(np.diff(starts // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Group texts into contiguous slices of about ``slice_bytes`` bytes."""
    return iter_slices(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def map_arrays(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It must return an array of the same length as its input.

    Directly nested calls run in the same worker, so intermediate results never return to the JVM.
    """

    @F.arrow_udf(return_type)
    def array_udf(values: pa.Array) -> pa.Array:
        return func(values)

    prepare_workers()
    return array_udf(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of whole texts cleaned by :func:`sanitize_text`. It must return one value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    return map_arrays(apply_in_slices, return_type, sanitize_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It may yield any number of output batches."""
    prepare_workers()
    return df.mapInArrow(func, schema)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of numbers into a binary value, which Spark transfers much faster than a list."""
    buffers = (
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    )
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
