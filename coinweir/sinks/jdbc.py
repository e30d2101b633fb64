"""JDBC-backed warehouse.

Spark commits each partition independently, so a failed job leaves a partial write and a retried
task can insert duplicates. Executors therefore write to a staging table. A single transaction then copies
the rows to the target, validates the row count, and records the load and its source files in two ledger tables.
"""

import math
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType, TimestampType

from coinweir.folders import create_empty_df

LOAD_LEDGER = "coinweir_loads"
FILE_LEDGER = "coinweir_files"

_CREATE_LEDGERS = {
    LOAD_LEDGER: f"""CREATE TABLE {LOAD_LEDGER} (
        table_name VARCHAR(200) NOT NULL, load_id VARCHAR(200) NOT NULL, PRIMARY KEY (table_name, load_id))""",
    FILE_LEDGER: f"""CREATE TABLE {FILE_LEDGER} (
        table_name VARCHAR(200) NOT NULL, id_hash INTEGER NOT NULL, file_id VARCHAR(200) NOT NULL,
        PRIMARY KEY (table_name, id_hash, file_id))""",
}
_INSERT_LOAD = f"INSERT INTO {LOAD_LEDGER} VALUES (?, ?)"
_FIND_LOAD = f"SELECT 1 FROM {LOAD_LEDGER} WHERE table_name = ? AND load_id = ?"
_DELETE_LEDGER_ENTRIES = [
    f"DELETE FROM {ledger} WHERE table_name = ?" for ledger in _CREATE_LEDGERS
]
_FILE_LOG_COLUMN_TYPES = {
    "createTableColumnTypes": "table_name VARCHAR(200), file_id VARCHAR(200)"
}

# "Table not found" SQLSTATE codes for MySQL and H2, PostgreSQL, Derby, Db2 and SQL Server,
# plus Oracle's (SQLSTATE, error code) pair.
_TABLE_NOT_FOUND_CODES = {
    "42S02",
    "42S04",
    "42P01",
    "42X05",
    "42Y07",
    "42704",
    "S0002",
    ("42000", 942),
}

# numPartitions caps the number of concurrent connections on a large cluster.
_WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "32"}
_READ_PARTITIONS = 32
_MAX_STAGING_ATTEMPTS = 3

# Feeds load concurrently, and only one of them may create the ledger tables.
_CREATE_TABLE_LOCK = threading.Lock()


def _prepare_statement(
    connection: JavaObject, statement: str, *params: str
) -> JavaObject:
    prepared = connection.prepareStatement(statement)
    for index, value in enumerate(params, start=1):
        prepared.setString(index, value)
    return prepared


def _to_long_bound(value: float) -> int:
    """Clamp a bound to fit the 64-bit integer Spark expects. Out-of-range rows go to the first or last partition."""
    return 2**62 if math.isnan(value) else int(max(-(2**62), min(value, 2**62)))


@dataclass(frozen=True)
class JdbcWarehouse:
    """Warehouse tables at a JDBC ``url``. ``options`` are Spark's JDBC options, including credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def append(
        self, table: str, df: DataFrame, load_id: str, files_df: DataFrame | None = None
    ) -> None:
        target = self._created(table, df)
        if not self.has_load(table, load_id):
            self._publish(target, df, files_df, [(_INSERT_LOAD, target, load_id)])

    def replace(
        self, table: str, df: DataFrame, files_df: DataFrame | None = None
    ) -> None:
        target = self._created(table, df)
        self._publish(
            target,
            df,
            files_df,
            [
                (f"DELETE FROM {target}",),
                *((sql, target) for sql in _DELETE_LEDGER_ENTRIES),
            ],
        )

    def published(self, table: str) -> DataFrame:
        target = self._name(table)
        if not (self._exists(target) and self._exists(FILE_LEDGER)):
            return create_empty_df(self.spark, "file_id string")
        ledger_df = self._scan_in_ranges(FILE_LEDGER).toDF(
            "table_name", "id_hash", "file_id"
        )
        return ledger_df.filter(ledger_df["table_name"] == target).select("file_id")

    def has_load(self, table: str, load_id: str) -> bool:
        target = self._name(table)
        if not (self._exists(target) and self._exists(LOAD_LEDGER)):
            return False
        with self._transaction() as connection:
            return (
                _prepare_statement(connection, _FIND_LOAD, target, load_id)
                .executeQuery()
                .next()
            )

    def read(self, table: str, schema: StructType) -> DataFrame:
        if not self._exists(self._name(table)):
            return create_empty_df(self.spark, schema)
        return self._scan_in_ranges(self._name(table)).select(*schema.names)

    def _name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def _scan(self, target: str, **options: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, target, properties={**options, **self.options}
        )

    def _scan_in_ranges(self, target: str) -> DataFrame:
        """Read in parallel, range-partitioned on the first timestamp column, or else the first numeric column."""
        unpartitioned_df = self._scan(target)
        timestamp_columns, numeric_columns = (
            [
                column.name
                for column in unpartitioned_df.schema
                if isinstance(column.dataType, data_type)
            ]
            for data_type in (TimestampType, NumericType)
        )
        if not timestamp_columns + numeric_columns:
            return unpartitioned_df
        name = (timestamp_columns + numeric_columns)[0]
        column = self._dialect().quoteIdentifier(name)
        with self._transaction() as connection:
            bounds = _prepare_statement(
                connection, f"SELECT MIN({column}), MAX({column}) FROM {target}"
            ).executeQuery()
            bounds.next()
            if bounds.getString(1) is None:
                return unpartitioned_df
            low, high = (
                (
                    bounds.getTimestamp(i).toString()
                    if timestamp_columns
                    else str(_to_long_bound(bounds.getDouble(i)))
                )
                for i in (1, 2)
            )
        num_partitions = str(
            min(_READ_PARTITIONS, self.spark.sparkContext.defaultParallelism)
        )
        return self._scan(
            target,
            partitionColumn=name,
            lowerBound=low,
            upperBound=high,
            numPartitions=num_partitions,
        )

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _created(self, table: str, df: DataFrame) -> str:
        """Ensure the target and ledgers exist and return the target name. A recreated table has no load history."""
        target = self._name(table)
        with _CREATE_TABLE_LOCK:
            for ledger, create_sql in _CREATE_LEDGERS.items():
                if not self._exists(ledger):
                    self._execute(create_sql)
            if not self._exists(target):
                for delete_sql in _DELETE_LEDGER_ENTRIES:
                    self._execute(delete_sql, target)
                self._create(df.limit(0), target)
        return target

    def _create(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.url, table, "errorifexists", {**_WRITE_DEFAULTS, **self.options}
        )

    def _publish(
        self,
        target: str,
        df: DataFrame,
        files_df: DataFrame | None,
        statements: Sequence[Sequence[str]],
    ) -> None:
        """Atomically run the parameterized ``statements``, insert ``df`` and record ``files_df`` in the ledger."""
        writes = [(self, target, df)]
        if files_df is not None:
            ledger_df = files_df.select(
                F.lit(target).alias("table_name"),
                F.hash("file_id").alias("id_hash"),
                "file_id",
            )
            writes.append(
                (
                    replace(self, options={**self.options, **_FILE_LOG_COLUMN_TYPES}),
                    FILE_LEDGER,
                    ledger_df,
                )
            )
        row_counts = [source_df.count() for _, _, source_df in writes]
        for _ in range(_MAX_STAGING_ATTEMPTS):
            with ExitStack() as stack:
                inserts = [
                    self._move(
                        stack.enter_context(writer._staged(source_df, table)),
                        table,
                        source_df.columns,
                    )
                    for writer, table, source_df in writes
                ]
                with self._transaction() as connection:
                    for statement in statements:
                        _prepare_statement(connection, *statement).executeUpdate()
                    if [
                        _prepare_statement(connection, sql).executeLargeUpdate()
                        for sql in inserts
                    ] == row_counts:
                        connection.commit()
                        return
        raise RuntimeError(
            f"Staging for {target} did not hold the expected {row_counts[0]} rows; nothing was published."
        )

    def _move(self, staging: str, target: str, columns: Sequence[str]) -> str:
        quote = self._dialect().quoteIdentifier
        names_by_lowercase = {name.lower(): name for name in self._scan(target).columns}
        target_columns = ", ".join(
            quote(names_by_lowercase.get(name.lower(), name)) for name in columns
        )
        return f"INSERT INTO {target} ({target_columns}) SELECT {', '.join(map(quote, columns))} FROM {staging}"

    @contextmanager
    def _staged(self, df: DataFrame, target: str) -> Iterator[str]:
        staging = f"{target}_{uuid.uuid4().hex[:12]}"
        try:
            self._create(df, staging)
            yield staging
        finally:
            if self._exists(staging):
                self._execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection from Spark's connection factory, rolling back uncommitted work on exit."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": LOAD_LEDGER}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _execute(self, statement: str, *params: str) -> None:
        with self._transaction() as connection:
            _prepare_statement(connection, statement, *params).execute()
            connection.commit()

    def _exists(self, table: str) -> bool:
        with self._transaction() as connection:
            try:
                _prepare_statement(
                    connection, f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).executeQuery()
            except Py4JJavaError as error:
                sql_state = error.java_exception.getSQLState()
                error_code = error.java_exception.getErrorCode()
                if _TABLE_NOT_FOUND_CODES.isdisjoint(
                    [sql_state, (sql_state, error_code)]
                ):
                    raise
                return False
        return True
