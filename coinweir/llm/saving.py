"""Save and load fitted model parameters as Parquet on any file system that Spark supports."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from coinweir.folders import escape_glob


def save_arrays(folder: str, **arrays: pa.Array | np.ndarray | list) -> None:
    """Write flat arrays to a new single-row Parquet table, with one column per array."""
    table = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(array)], pa.array(array))
            for name, array in arrays.items()
        }
    )
    SparkSession.active().createDataFrame(table).write.parquet(folder)


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, keyed by name."""
    table = spark.read.parquet(escape_glob(folder)).toArrow()
    return {
        name: table[name][0].values.to_numpy(zero_copy_only=False)
        for name in table.column_names
    }
