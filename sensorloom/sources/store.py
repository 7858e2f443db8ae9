"""Common interface for table stores."""

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions.columns import implied_task, classify_data_type, quoted
from sensorloom.validation import require_non_empty

# Temporary views are session-scoped, so access from concurrent jobs must be serialized.
_TEMP_VIEW_LOCK = threading.Lock()


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query with ``tables`` registered as temporary views, then restore the session's original views."""
    require_non_empty(query, "query")
    with _TEMP_VIEW_LOCK, _temporary_views(spark, tables):
        return spark.sql(query)


@contextmanager
def _temporary_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    existing_views = {
        view.viewName.lower()
        for view in spark.sql("SHOW VIEWS").collect()
        if view.isTemporary
    }
    shadowed_views = {
        name: spark.table(quoted(name))
        for name in tables
        if name.lower() in existing_views
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(quoted(name))
        yield
    finally:
        for name in tables:
            if name in shadowed_views:
                shadowed_views[name].createOrReplaceTempView(quoted(name))
            else:
                spark.catalog.dropTempView(name)


class Store(ABC):
    """A collection of named tables. Errors are raised, never reported as an empty table or a count of 0."""

    remembers_writers: ClassVar[bool] = False

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the names of all tables."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read an entire table."""

    @abstractmethod
    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if it does not exist."""

    def append_once(self, rows: DataFrame, table: str, writer_id: str) -> bool:
        """Append idempotently per ``writer_id``. A retry, even after a crash, completes the write without duplicates.

        Returns whether ``rows`` were read; they are skipped if an earlier call has already written them.
        """
        raise ValueError(f"A {type(self).__name__} does not remember its writers")

    @abstractmethod
    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite the table's data and schema with ``rows``, which may be read from the same table."""

    def query(self, query: str) -> DataFrame:
        """Run a SQL query against the store's tables."""
        require_non_empty(query, "query")
        referenced_tables = [
            name
            for name in self.tables()
            if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", query, re.IGNORECASE)
        ]
        return run_sql(
            self.spark, query, {name: self.read(name) for name in referenced_tables}
        )

    def count(self, table: str) -> DataFrame:
        """Return a single-row DataFrame with the table's ``row_count``."""
        return self.read(table).agg(F.count("*").alias("row_count"))

    def inventory(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return one row per table column with its index, kind, implied ML task as a target, and table row count."""
        existing_tables = self.tables()
        unknown_tables = [name for name in tables or () if name not in existing_tables]
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")
        metadata_dfs = [
            self._describe(name)
            for name in require_non_empty(tables or existing_tables, "list of tables")
        ]
        return reduce(DataFrame.unionByName, metadata_dfs)

    def _describe(self, table: str) -> DataFrame:
        schema = self.read(table).schema
        index = F.col("column_index")
        columns_df = self.count(table).select(
            "*", F.posexplode(F.lit(schema.names)).alias("column_index", "column_name")
        )
        return columns_df.select(
            F.lit(table).alias("table_name"),
            "column_name",
            "column_index",
            F.lit([classify_data_type(field.dataType) for field in schema])[
                index
            ].alias("kind"),
            F.lit([implied_task(field.dataType) for field in schema])[index].alias(
                "implied_task"
            ),
            "row_count",
        )
