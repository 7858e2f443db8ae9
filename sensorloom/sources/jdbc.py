"""Relational database access over JDBC. The JDBC driver JAR must be on Spark's classpath."""

import hashlib
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from sensorloom.functions.columns import quoted
from sensorloom.operators.small_tables import collect_small
from sensorloom.session import run_concurrently
from sensorloom.sources.naming import sanitize_columns
from sensorloom.sources.store import Store
from sensorloom.storage import materialize
from sensorloom.validation import require_non_empty

READ_BATCH_ROWS = 10_000
WRITE_BATCH_ROWS = 1000
ROWS_PER_RANGE = 1 << 20
MAX_RANGES = 1_000_000

# Tracks the staged row ranges of each append (``delivery``) and whether they have been copied to the target table.
LEDGER_TABLE = "sensorloom_deliveries"
_LEDGER_COLUMNS = """delivery VARCHAR(64) NOT NULL, first_row BIGINT NOT NULL, last_row BIGINT, staging VARCHAR(64),
    is_copied INT, PRIMARY KEY (delivery, first_row)"""


@dataclass(frozen=True)
class Dialect:
    """Database-specific connection defaults, identifier quoting, column naming rules and SQL templates.

    ``text_type`` overrides Spark's default string column type for databases in which that type is not comparable.
    """

    url: str
    jdbc_class: str
    naming_rule: str
    defaults: Mapping[str, str | int] = field(default_factory=dict)
    quote: str = '"'
    text_type: str | None = None
    refresh: str | None = None
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    index: str | None = "CREATE INDEX {name} ON {table} ({column})"


DIALECTS = {
    "mysql": Dialect(
        "jdbc:mysql://{host}:{port}/{database}?useCursorFetch=true&rewriteBatchedStatements=true",
        "com.mysql.cj.jdbc.Driver",
        "keep_dots",
        {"port": 3306},
        quote="`",
    ),
    "postgres": Dialect(
        "jdbc:postgresql://{host}:{port}/{database}",
        "org.postgresql.Driver",
        "unchanged",
        {"port": 5432},
    ),
    # CrateDB uses the PostgreSQL wire protocol, makes new rows visible only after a refresh, and indexes
    # every column automatically.
    "cratedb": Dialect(
        "jdbc:postgresql://{host}:{port}/{database}",
        "org.postgresql.Driver",
        "strict",
        {"port": 5432, "user": "crate", "database": "doc"},
        refresh="REFRESH TABLE {table}",
        index=None,
    ),
    # Embedded Derby runs in a single JVM, so it only works in local mode.
    "derby": Dialect(
        "jdbc:derby:{database};create=true",
        "org.apache.derby.jdbc.EmbeddedDriver",
        "unchanged",
        text_type="VARCHAR(32672)",
        rename="RENAME TABLE {old} TO {new}",
    ),
}


class JdbcStore(Store):
    """JDBC store that pushes SQL queries down to the database.

    Reads use ``connections`` parallel connections, partitioned by ``partition_column`` (numeric, date or timestamp)
    or else by the first integer column. Non-deterministic queries must use a single connection.
    The other settings are ``host``, ``port``, ``database``, ``user`` and ``password``, or a complete ``url``.
    ``password_variable`` names an environment variable that holds the password, to keep it out of settings files.
    """

    remembers_writers = True

    def __init__(
        self,
        spark: SparkSession,
        kind: str,
        partition_column: str | None = None,
        connections: int = 8,
        **settings: Any,
    ):
        super().__init__(spark)
        self.dialect = DIALECTS[kind]
        self.partition_column = partition_column
        self.connections = connections
        overrides = {name: value for name, value in settings.items() if value}
        settings = {"host": "localhost", **self.dialect.defaults, **overrides}
        if env_var := settings.get("password_variable"):
            settings["password"] = require_non_empty(
                os.environ.get(env_var), f"environment variable {env_var}"
            )
        require_non_empty(settings.get("url") or settings.get("database"), "database")
        self.url = settings.get("url") or self.dialect.url.format(**settings)
        credentials = {
            name: str(settings[name])
            for name in ("user", "password")
            if name in settings
        }
        self.properties = {"driver": self.dialect.jdbc_class, **credentials}

    def tables(self) -> list[str]:
        return [name for name in self._relations() if name != LEDGER_TABLE]

    def _relations(self) -> list[str]:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in ("TABLE", "VIEW"):
                    names.append(result_set.getString("TABLE_NAME"))
            return sorted(names)

    def read(self, table: str) -> DataFrame:
        return self.query(
            f"SELECT * FROM {self._quoted(require_non_empty(table, 'table name'))}"
        )

    def count(self, table: str) -> DataFrame:
        """Push the row count down to the database to avoid fetching the rows."""
        count_df = self._reader(
            f"(SELECT COUNT(*) AS n FROM {self._quoted(table)}) counted"
        ).load()
        return count_df.select(count_df[0].cast("bigint").alias("row_count"))

    def query(self, query: str) -> DataFrame:
        subquery = (
            f"({require_non_empty(query, 'query').strip().rstrip(';')}\n) extracted"
        )
        reader = self._reader(subquery)
        schema = reader.load().schema
        integer_cols = [
            column.name
            for column in schema
            if isinstance(column.dataType, IntegralType)
        ]
        candidate_cols = [
            name
            for name in (self.partition_column, *integer_cols)
            if name in schema.names
        ]
        if candidate_cols and self.connections > 1:
            partition_col = self._quoted(candidate_cols[0])
            bounds_df = self._reader(
                f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {subquery}) bounds"
            ).load()
            low, high = bounds_df.select(
                *[F.col(name).cast("string") for name in bounds_df.columns]
            ).first()
            if low is not None:
                reader.options(
                    partitionColumn=partition_col,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return reader.load()

    def append(self, rows: DataFrame, table: str) -> None:
        self.append_once(rows, table, uuid.uuid4().hex)

    def append_once(self, rows: DataFrame, table: str, writer_id: str) -> bool:
        """Append rows with exactly-once semantics.

        A task lost just after committing is retried and inserts duplicates, so rows are first assigned IDs and written
        to a staging table. Each ID range is then deduplicated and copied in its own transaction, which also marks it
        as copied in ``LEDGER_TABLE``. A later call with the same ``writer_id`` copies only the remaining ranges.
        """
        target_table = self._quoted(require_non_empty(table, "table name"))
        ledger_table = self._quoted(LEDGER_TABLE)
        delivery_id = hashlib.sha256(f"{writer_id}/{table}".encode()).hexdigest()
        rows = sanitize_columns(rows, self.dialect.naming_rule)
        self._create_if_absent(rows, target_table)
        if LEDGER_TABLE not in self._relations():
            self._execute(f"CREATE TABLE {ledger_table} ({_LEDGER_COLUMNS})")
        ledger_query = f"(SELECT staging, first_row, last_row, is_copied FROM {ledger_table} WHERE delivery = '{delivery_id}') listed"
        existing_ranges = collect_small(
            self._reader(ledger_query).load(), MAX_RANGES, "ranges of rows"
        )
        ranges = existing_ranges or self._stage(rows, delivery_id)
        staging_name = ranges[0][0]
        row_id_col = self._quoted("staged_row")
        column_list = ", ".join(map(self._quoted, rows.columns))
        select_list = ", ".join(map(self._comparable, rows.schema))

        def copy_range(bounds: tuple[int, int]) -> None:
            first, last = bounds
            range_source = f"{self._quoted(staging_name)} WHERE {row_id_col} BETWEEN {first} AND {last}"
            dedup_query = (
                f"SELECT DISTINCT {row_id_col}, {select_list} FROM {range_source}"
            )
            self._execute(
                f"INSERT INTO {target_table} ({column_list}) SELECT {column_list} FROM ({dedup_query}) staged",
                f"UPDATE {ledger_table} SET is_copied = 1 WHERE delivery = '{delivery_id}' AND first_row = {first}",
            )

        run_concurrently(
            self.spark,
            copy_range,
            [(first, last) for _, first, last, is_copied in ranges if not is_copied],
        )
        self._refresh(target_table)
        if staging_name in self._relations():
            self._execute(f"DROP TABLE {self._quoted(staging_name)}")
        return not existing_ranges

    def replace(self, rows: DataFrame, table: str) -> None:
        """Write the rows to a new table, then drop the existing table and rename the new one to replace it."""
        target_table = self._quoted(require_non_empty(table, "table name"))
        incoming_name = f"incoming_{uuid.uuid4().hex}"
        self.append(rows, incoming_name)
        drop_statements = (
            [f"DROP TABLE {target_table}"] if table in self._relations() else []
        )
        self._execute(
            *drop_statements,
            self.dialect.rename.format(
                old=self._quoted(incoming_name), new=target_table
            ),
        )

    def _stage(
        self, rows: DataFrame, delivery_id: str
    ) -> list[tuple[str, int, int, int]]:
        """Write the rows with IDs to a new staging table, then record their ID ranges in the ledger and return them."""
        staging_name = f"staging_{uuid.uuid4().hex}"
        staging_table = self._quoted(staging_name)
        staged_df = materialize(
            rows.withColumn("staged_row", F.monotonically_increasing_id())
        )
        self._write(staged_df.limit(0), staging_table)
        try:
            self._write(staged_df, staging_table)
        except Exception:
            self._execute(f"DROP TABLE {staging_table}")
            raise
        self._refresh(staging_table)
        if self.dialect.index:
            index_params = {
                "name": f"{staging_name}_rows",
                "table": staging_table,
                "column": self._quoted("staged_row"),
            }
            self._execute(self.dialect.index.format(**index_params))
        range_starts = staged_df.selectExpr(
            f"staged_row - staged_row % {ROWS_PER_RANGE}"
        ).distinct()
        range_starts = [
            first
            for (first,) in collect_small(range_starts, MAX_RANGES, "ranges of rows")
        ] or [0]
        ranges = [
            (staging_name, first, first + ROWS_PER_RANGE - 1, 0)
            for first in range_starts
        ]
        insert_prefix = f"INSERT INTO {self._quoted(LEDGER_TABLE)} (delivery, staging, first_row, last_row, is_copied) VALUES"
        self._execute(*[f"{insert_prefix} {(delivery_id, *entry)}" for entry in ranges])
        return ranges

    def _has_own_text_type(self, column: StructField) -> bool:
        return self.dialect.text_type is not None and isinstance(
            column.dataType, StringType
        )

    def _comparable(self, column: StructField) -> str:
        name = self._quoted(column.name)
        return (
            f"CAST({name} AS {self.dialect.text_type}) AS {name}"
            if self._has_own_text_type(column)
            else name
        )

    def _create_if_absent(self, rows: DataFrame, relation: str) -> None:
        string_fields = filter(self._has_own_text_type, rows.schema)
        column_types = ", ".join(
            f"{quoted(column.name)} {self.dialect.text_type}"
            for column in string_fields
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        empty_df = self.spark.range(0).select(
            [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in rows.schema
            ]
        )
        empty_df.write.options(**options).jdbc(
            self.url, relation, "append", self.properties
        )

    def _quoted(self, name: str) -> str:
        quote_char = self.dialect.quote
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def _reader(self, relation: str) -> DataFrameReader:
        options = {
            "url": self.url,
            "dbtable": relation,
            "fetchsize": READ_BATCH_ROWS,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _write(self, rows: DataFrame, relation: str) -> None:
        writer = rows.write.options(
            batchsize=WRITE_BATCH_ROWS, numPartitions=self.connections
        )
        writer.jdbc(self.url, relation, "append", self.properties)

    def _refresh(self, relation: str) -> None:
        if self.dialect.refresh:
            self._execute(self.dialect.refresh.format(table=relation))

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction, where the database supports it."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            self.dialect.jdbc_class
        )
        credentials = jvm.java.util.Properties()
        for name in ("user", "password"):
            if name in self.properties:
                credentials.setProperty(name, self.properties[name])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, credentials)
        try:
            yield connection
        finally:
            connection.close()
