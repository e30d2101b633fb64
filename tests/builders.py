"""Builders for small test inputs. Omitted fields default to null."""

import json
import os
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from coinweir.schemas import TABLES


def at(text: str) -> datetime:
    """Parse an ISO timestamp into the naive UTC form used to compare results."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or a source table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), DataType.fromDDL(TABLES.get(schema, schema))
    )


def write_tables(folder: Path, **rows: list) -> str:
    """Write all source tables as Parquet; unspecified tables are empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_part_file(folder: Path, table_name: str, rows: list) -> None:
    """Append a Parquet part file to a source table."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def with_fetch_metadata(
    *rows: dict, fetched_at: str = "2025-01-10T00:00"
) -> list[dict]:
    """Add fetch metadata columns, with increasing fetch IDs so that later rows are newer."""
    return [
        {"fetch_id": i, "item_no": 1, "fetched_at": at(fetched_at), **row}
        for i, row in enumerate(rows, 1)
    ]


def make_database_url() -> str:
    """Return the JDBC URL of a new in-memory Derby database. It runs in Spark's JVM and opens no port."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def serialize_body(content) -> str:
    return content if isinstance(content, str) else json.dumps(content, indent=2)


def make_landing_df(
    spark: SparkSession, feed: str, *bodies, folder: str = "daily"
) -> DataFrame:
    """Create a DataFrame of landing files named ``0.json``, ``1.json`` and so on, oldest first."""
    rows = [
        (f"{i}.json", feed, folder, datetime(2025, 1, 1, 0, i), serialize_body(body))
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, "raw_files", rows)


def land(
    root: Path, relative_path: str, content, modified_at: str = "2025-01-01T00:00"
) -> None:
    """Write a file to the landing directory and set its modification time."""
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(serialize_body(content), encoding="utf-8")
    mtime = at(modified_at).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))
