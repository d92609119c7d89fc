"""JDBC access to the raw and calc tables in a SQL database.

Spark commits JDBC writes per task, so a failed or retried task could leave missing or duplicate
rows. Appends therefore write to a staging table first. A single database transaction then copies
the rows to the target table and records the load label in a ledger table.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.functions.prices import finite_or_null
from candlemill.functions.times import (
    floor_time,
    from_timestamp_ntz,
    to_timestamp_ntz,
    utc_date,
)
from candlemill.plans.scratch import materialize, is_local_mode, scratch_folder

SETTINGS_PREFIX = "spark.candlemill.jdbc."
SYMBOL_LENGTH = 50
LEDGER_TABLE = "bar_loads"

_URL_SETTING = f"{SETTINGS_PREFIX}url"
_MISSING_URL_MESSAGE = f"set {_URL_SETTING} to a database that all executors reach"
_ROW_ID = "row_id"
_ROWS_PER_CONNECTION = 50_000


def symbol_fits() -> Column:
    """Check that `sym` is null or at most 50 Latin-1 characters, as the database requires."""
    return F.col("sym").isNull() | F.col("sym").rlike(
        rf"\A[\x00-\xFF]{{0,{SYMBOL_LENGTH}}}\z"
    )


class _Transaction:
    """Executes SQL statements on an open JDBC connection."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection
        self._about = connection.getMetaData()

    def quoted(self, *names: str) -> str:
        quote = self._about.getIdentifierQuoteString()
        return ", ".join(f"{quote}{name}{quote}" for name in names)

    def has_table(self, name: str) -> bool:
        stored_name = name.upper() if self._about.storesUpperCaseIdentifiers() else name
        return self._about.getTables(
            self._connection.getCatalog(), None, stored_name, None
        ).next()

    def zoneless_time_type(self) -> str:
        converts_time_zones = self._about.getDatabaseProductName() in (
            "MySQL",
            "MariaDB",
        )
        return "DATETIME" if converts_time_zones else "TIMESTAMP"

    def run(self, sql: str, *params: str) -> None:
        self._prepare(sql, params).executeUpdate()

    def first_row(self, sql: str, *params: str) -> list[str | None]:
        result = self._prepare(sql, params).executeQuery()
        result.next()
        row = [
            result.getString(i + 1)
            for i in range(result.getMetaData().getColumnCount())
        ]
        result.close()
        return row

    def _prepare(self, sql: str, params: tuple[str, ...]) -> Any:
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        return statement


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    Attributes:
        url: the JDBC URL. Its driver must be on Spark's classpath.
        properties: connection properties, such as `user` and `password`.
        connections: the maximum number of concurrent connections per read or write.
        indexed: whether to index new tables on symbol and timestamp.
        raw_name, calc_name: the names of the raw and calc tables.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    indexed: bool = True
    raw_name: str = "raw_bars"
    calc_name: str = "calc_bars"

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Load the connection settings from the Spark session config."""
        credentials = {
            key: spark.conf.get(SETTINGS_PREFIX + key, None)
            for key in ("user", "password")
        }
        url = spark.conf.get(_URL_SETTING, None)
        if not url:
            raise ValueError(_MISSING_URL_MESSAGE)
        return cls(
            spark, url, {key: value for key, value in credentials.items() if value}
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database":
        """Return the configured database with unique table names, or an embedded one if unset."""
        if not spark.conf.get(_URL_SETTING, None):
            return cls.in_process(spark)
        run_id = uuid.uuid4().hex
        return replace(
            cls.of_session(spark), raw_name=f"raw_{run_id}", calc_name=f"calc_{run_id}"
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Return a new on-disk embedded Derby database. Requires Spark local mode."""
        if not is_local_mode(spark):
            raise ValueError(_MISSING_URL_MESSAGE)
        # Prevent Derby from writing a log file to the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        db_path = urlparse(scratch_folder(spark, "derby")).path
        return cls(spark, f"jdbc:derby:directory:{db_path};create=true", indexed=False)

    @property
    def raw(self) -> "DatabaseTable":
        """The table of raw bars, as received."""
        return DatabaseTable(self, self.raw_name, schemas.BAR)

    @property
    def calc(self) -> "DatabaseTable":
        """The table of bars with all calculated indicators."""
        return DatabaseTable(self, self.calc_name, schemas.CALC_SCHEMA)

    @contextmanager
    def transaction(self) -> Iterator[_Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with nullable columns and no primary key.

    Timestamps are stored as timezone-naive UTC with second precision. JDBC converts them through
    the JVM's default time zone, which should not observe daylight saving time.
    """

    database: Database
    name: str
    schema: StructType

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"not a plain table name: {self.name!r}")

    def create(self) -> None:
        """Create this table and the ledger table if they do not exist."""
        with self.database.transaction() as txn:
            if not txn.has_table(LEDGER_TABLE):
                txn.run(
                    f"CREATE TABLE {LEDGER_TABLE} (load_label VARCHAR(190) NOT NULL PRIMARY KEY)"
                )
            if txn.has_table(self.name):
                return
            txn.run(f"CREATE TABLE {self.name} ({self._definition(txn)})")
            if self.database.indexed:
                txn.run(
                    f"CREATE INDEX {self.name}_sym ON {self.name} ({txn.quoted('sym', 's')})"
                )
                txn.run(
                    f"CREATE INDEX {self.name}_s ON {self.name} ({txn.quoted('s')})"
                )

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        with self.database.transaction() as txn:
            query = f"SELECT COUNT(*) FROM {LEDGER_TABLE} WHERE load_label = ?"
            return txn.first_row(query, f"{self.name}:{label}") != ["0"]

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows atomically, propagating database errors. A repeated `label` is a no-op."""
        self._load(df, label, replacing=False)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert rows by symbol and timestamp, with the same guarantees as `append`.

        The database collation may ignore case or trailing spaces, so symbols are compared in Spark
        and all rows at the affected timestamps are rewritten.
        """
        df = materialize(
            df.select(*self.schema.names).withColumn("s", floor_time("s", 1))
        )
        since = df.agg(utc_date(F.min("s"))).first()[0] or date.max
        unchanged_df = (
            self.read(since).join(df, "s", "semi").join(df, ["sym", "s"], "anti")
        )
        self._load(df.unionByName(unchanged_df), label, replacing=True)

    def _load(self, df: DataFrame, label: str, replacing: bool) -> None:
        if label and self.has_load(label):
            return
        df_with_ids = self._storable(df).withColumn(
            _ROW_ID, F.monotonically_increasing_id()
        )
        df_with_ids = materialize(df_with_ids)
        with self._staging_table() as staging_table:
            n_rows = self._stage(df_with_ids, staging_table)
            self._publish(staging_table, n_rows, label, replacing)

    def read(
        self, since: date | None = None, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table in parallel, optionally filtered by UTC start date and symbols."""
        database = self.database
        with database.transaction() as txn:
            time_col = txn.quoted("s")
            query = (
                f"SELECT COUNT(*), MIN({time_col}), MAX({time_col}) FROM {self.name}"
            )
            date_filter = (
                f"{time_col} >= {{ts '{since} 00:00:00'}}" if since else "1 = 1"
            )
            n_rows, min_ts, max_ts = txn.first_row(f"{query} WHERE {date_filter}")
        n_partitions = min(
            database.connections, math.ceil(int(n_rows) / _ROWS_PER_CONNECTION)
        )
        options = {
            **database.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        time_ranges = (
            _time_range_predicates(time_col, min_ts, max_ts, n_partitions)
            if min_ts
            else [date_filter]
        )
        predicates = [f"{date_filter} AND ({time_range})" for time_range in time_ranges]
        reader = database.spark.read
        df = reader.jdbc(
            database.url, self.name, predicates=predicates, properties=options
        )
        if symbols is not None:
            # The pushed-down filter may ignore case or trailing spaces, so filter again in Spark.
            exact_match = F.array_contains(
                F.lit(list(symbols)).cast("array<string>"), F.col("sym")
            )
            df = df.where(F.col("sym").isin(list(symbols))).where(exact_match)
        return df.withColumn("s", from_timestamp_ntz(F.col("s"))).select(
            *self.schema.names
        )

    def _definition(self, txn: _Transaction) -> str:
        sql_types = {
            schemas.TIME: txn.zoneless_time_type(),
            schemas.DOUBLE: "DOUBLE PRECISION",
            schemas.TEXT: f"VARCHAR({SYMBOL_LENGTH})",
        }
        return ", ".join(
            f"{txn.quoted(f.name)} {sql_types[f.dataType]}" for f in self.schema
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        double_cols = [
            column.name for column in self.schema if column.dataType == schemas.DOUBLE
        ]
        conversions = {name: finite_or_null(name) for name in double_cols}
        conversions["s"] = to_timestamp_ntz(floor_time("s", 1))
        return df.select(*self.schema.names).withColumns(conversions)

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex}"
        with self.database.transaction() as txn:
            txn.run(
                f"CREATE TABLE {name} ({self._definition(txn)}, {txn.quoted(_ROW_ID)} BIGINT)"
            )
        try:
            yield name
        finally:
            with self.database.transaction() as txn:
                txn.run(f"DROP TABLE {name}")

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Write to the staging table in parallel and return the input row count."""
        database = self.database
        n_rows, n_with_symbol = df.agg(F.count("*"), F.count("sym")).first()
        options = {
            **database.properties,
            "numPartitions": str(database.connections),
            "batchsize": "10000",
        }
        # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column. Rows
        # with a null symbol are therefore written without that column.
        has_symbol = F.col("sym").isNotNull()
        subsets = (
            (df.where(has_symbol), n_with_symbol),
            (df.where(~has_symbol).drop("sym"), n_rows - n_with_symbol),
        )
        for subset_df, row_count in subsets:
            if row_count:
                subset_df.write.jdbc(database.url, staging_table, "append", options)
        return n_rows

    def _publish(
        self, staging_table: str, n_rows: int, label: str, replacing: bool
    ) -> None:
        with self.database.transaction() as txn:
            if label:
                txn.run(
                    f"INSERT INTO {LEDGER_TABLE} VALUES (?)", f"{self.name}:{label}"
                )
            if replacing:
                time_col = txn.quoted("s")
                txn.run(
                    f"DELETE FROM {self.name} WHERE {time_col} IN (SELECT {time_col} FROM {staging_table})"
                )
            # Extra rows mean a task ran twice. Its duplicates share row IDs, so DISTINCT drops them.
            has_duplicates = txn.first_row(f"SELECT COUNT(*) FROM {staging_table}") != [
                str(n_rows)
            ]
            source = (
                f"(SELECT DISTINCT * FROM {staging_table}) AS once"
                if has_duplicates
                else staging_table
            )
            columns = txn.quoted(*self.schema.names)
            txn.run(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {source}"
            )


def _time_range_predicates(
    column: str, min_ts: str, max_ts: str, n_partitions: int
) -> list[str]:
    """Build predicates for roughly equal time ranges that cover all rows, including null times."""
    start = datetime.fromisoformat(min_ts)
    end = datetime.fromisoformat(max_ts)
    split_points = [
        (start + (end - start) * i / n_partitions).replace(microsecond=0)
        for i in range(n_partitions)
    ]
    bounds = [f"{{ts '{point}'}}" for point in split_points]
    predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        *predicates,
        f"{column} >= {bounds[-1]} OR {column} < {bounds[0]} OR {column} IS NULL",
    ]
