"""Read and write Parquet tables with many small partitions, on a file system mounted on all executors.

Spark initializes a reader or writer per file, and Hadoop's local file system may spawn a process for each
file and folder it creates. For files of a few kilobytes, this overhead dominates. Here Spark still
distributes the rows and files, but tasks do the file I/O with Arrow. The on-disk layout matches Spark's.
"""

import os
import re
import sys
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType, TimestampType

from coinweir.folders import create_empty_df

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 4096
_MAX_FILES_PER_BATCH = 500
_MAX_BYTES_PER_BATCH = 16 * 1024**2

# Up to this row count, dictionary encoding and statistics on string and nested columns cost more than they save.
_SMALL_FILE_ROW_THRESHOLD = 128

# Match how Spark encodes partition values in folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CODECS = {
    "uncompressed": "none",
    "none": "none",
    "gzip": "gzip",
    "zstd": "zstd",
    "lz4_raw": "lz4",
}


def repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition evenly by ``path``. Paths are small, so Spark would underestimate the work they represent."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def read_batches(
    source: pa.NativeFile, columns: list[str], int96_unit: str = "us"
) -> Iterator[pa.RecordBatch]:
    """Read one Parquet file as record batches, selecting the requested ``columns`` that exist in it."""
    file = pq.ParquetFile(source, coerce_int96_timestamp_unit=int96_unit)
    return file.iter_batches(
        min(file.metadata.num_rows + 1, _ROWS_PER_BATCH),
        columns=columns,
        use_threads=False,
    )


def coalesce_batches(
    labelled_batches: Iterable[tuple[str | None, pa.RecordBatch]], max_batches: int
) -> Iterator[tuple[pa.Array, dict]]:
    """Concatenate batches with the same schema, up to ``max_batches`` at a time, yielding row labels and columns."""
    labelled_batches = iter(labelled_batches)
    while True:
        batches_by_schema = defaultdict(list)
        size_bytes = 0
        for batch_count, (label, batch) in enumerate(labelled_batches, 1):
            batches_by_schema[
                batch.schema.remove_metadata().serialize().to_pybytes()
            ].append((label, batch))
            size_bytes += batch.get_total_buffer_size()
            if batch_count >= max_batches or size_bytes >= _MAX_BYTES_PER_BATCH:
                break
        if not batches_by_schema:
            return
        for group in batches_by_schema.values():
            labels, batches = zip(*group)
            label_indices = np.repeat(
                np.arange(len(labels)), [batch.num_rows for batch in batches]
            )
            combined = pa.concat_batches(batches)
            yield pa.array(labels, pa.string()).take(label_indices), dict(
                zip(combined.schema.names, combined.columns)
            )


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], partition_col: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[partition_col].fill_null(""))
        data_batch = batch.drop_columns(partition_col)
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, data_batch.slice(start, end - start)


def _peek_batches(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], bool]:
    """Consume just enough ``batches`` to tell whether a file is small. Return the consumed batches and that flag."""
    consumed, row_count = [], 0
    for batch in batches:
        consumed.append(batch)
        row_count += batch.num_rows
        if row_count > _SMALL_FILE_ROW_THRESHOLD:
            return consumed, False
    return consumed, True


def append_partitions(
    df: DataFrame, folder: str, partition_col: str, is_clustered: bool = False
) -> None:
    """Append ``df`` to the table in a mounted ``folder``, partitioned by the string column ``partition_col``.

    Each file stays hidden until it is complete. Its final name is the same in every task attempt, so retries
    are idempotent. Set ``is_clustered`` if rows already arrive grouped by partition value, in the same order in
    every attempt, to skip the sort. Otherwise each task must buffer or spill all its rows to sort them.
    """
    spark, job_id = df.sparkSession, uuid.uuid4()
    codec = _CODECS.get(
        spark.conf.get("spark.sql.parquet.compression.codec").lower(), "snappy"
    )
    path_encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    stats_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, TimestampType))
    ]
    small_file_options = {"use_dictionary": False, "write_statistics": stats_columns}

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for file_index, (value, group) in enumerate(
            groupby(_split_by_partition(batches, partition_col), itemgetter(0))
        ):
            escaped_value = (
                _PARTITION_ESCAPE_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", value
                )
                or _HIVE_DEFAULT_PARTITION
            )
            partition_dir = os.fsdecode(
                f"{folder}/{partition_col}={escaped_value}".encode(
                    path_encoding, "replace"
                )
            )
            file_name = f"part-{task.partitionId():05}-{job_id}-{file_index}.parquet"
            temp_path = f"{partition_dir}/.{file_name}.{task.taskAttemptId()}"
            os.makedirs(partition_dir, exist_ok=True)
            file_batches = map(itemgetter(1), group)
            head, is_small = _peek_batches(file_batches)
            options = small_file_options if is_small else {}
            with (
                pa.output_stream(
                    temp_path, compression=None, buffer_size=64 * 1024
                ) as file,
                pq.ParquetWriter(
                    file,
                    head[0].schema,
                    compression=codec,
                    store_schema=False,
                    **options,
                ) as writer,
            ):
                for batch in chain(head, file_batches):
                    writer.write_batch(batch)
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        return iter(())

    clustered_df = df if is_clustered else df.sortWithinPartitions(partition_col)
    clustered_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _iter_visible_entries(
    folder_batches: Iterable[pa.RecordBatch],
) -> Iterator[os.DirEntry]:
    for folder in _iter_paths(folder_batches):
        with os.scandir(folder) as entries:
            for entry in entries:
                if not entry.name.startswith((".", "_")) and not entry.name.endswith(
                    "._COPYING_"
                ):
                    yield entry


def _to_path_batches(entries: Iterable[os.DirEntry]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(entries, _ROWS_PER_BATCH):
        yield pa.record_batch({"path": [entry.path for entry in chunk]})


def _cast_to_field_type(
    values: pa.Array | None, field: pa.Field, num_rows: int
) -> pa.Array:
    if values is None:
        return pa.nulls(num_rows, field.type)
    if pa.types.is_timestamp(field.type) and pa.types.is_integer(values.type):
        raise TypeError(
            f"{field.name} is stored as {values.type}, which names no unit of time."
        )
    return values.cast(field.type)


def read_partitions(
    spark: SparkSession, folder: str, schema: StructType, partition_col: str
) -> DataFrame:
    """Read the table in a mounted ``folder``, partitioned by the string column ``partition_col``.

    Missing fields are read as null. Tasks list the files again for each action, so the driver holds no
    per-file state. There is no partition pruning: every file is read regardless of filters.
    """
    if not os.path.isdir(folder):
        return create_empty_df(spark, schema)
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    data_columns = [name for name in schema.names if name != partition_col]

    def list_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_path_batches(
            entry
            for entry in _iter_visible_entries(batches)
            if entry.name.startswith(f"{partition_col}=")
        )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_path_batches(
            entry for entry in _iter_visible_entries(batches) if entry.stat().st_size
        )

    def iter_file_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str | None, pa.RecordBatch]]:
        for path in _iter_paths(batches):
            escaped_value = path.split("/")[-2].partition("=")[2]
            with pa.OSFile(path) as file:
                for batch in read_batches(file, data_columns):
                    yield (
                        None
                        if escaped_value == _HIVE_DEFAULT_PARTITION
                        else unquote(escaped_value)
                    ), batch

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_values, columns in coalesce_batches(
            iter_file_batches(batches), _MAX_FILES_PER_BATCH
        ):
            columns[partition_col] = partition_values
            arrays = [
                _cast_to_field_type(
                    columns.get(field.name), field, len(partition_values)
                )
                for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    root_df = spark.range(1, numPartitions=1).select(F.lit(folder).alias("path"))
    partitions_df = repartition_paths(
        root_df.mapInArrow(list_partitions, "path string")
    )
    return repartition_paths(
        partitions_df.mapInArrow(list_files, "path string")
    ).mapInArrow(read_files, schema)
