"""Table stores backed by files in a folder or by the session catalog."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions.columns import quoted
from sensorloom.sources.store import Store
from sensorloom.storage import Files
from sensorloom.validation import require_non_empty

FILE_FORMATS = ("parquet", "orc", "json", "csv")
INCOMING, REPLACED = "_incoming", "_replaced"

# Spreadsheet-compatible CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class FolderStore(Store):
    """File-based store that keeps each table in the file or folder ``<path>/<name>.<format>``.

    CSV and JSON tables missing from ``schemas`` (DDL strings by table name) need an extra scan for schema inference.
    Data is never deleted: the previous contents of a replaced table are archived under ``<path>/_replaced``.
    """

    remembers_writers = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        schemas: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.path = require_non_empty(path, "store's path").rstrip("/")
        self.file_format = file_format
        self.options = {
            **(CSV_OPTIONS if file_format == "csv" else {}),
            **(options or {}),
        }
        self.schemas = schemas or {}

    def location(self, table: str) -> str:
        return (
            f"{self.path}/{require_non_empty(table, 'table name')}.{self.file_format}"
        )

    def tables(self) -> list[str]:
        suffix = f".{self.file_format}"
        return [
            name.removesuffix(suffix)
            for name in Files(self.spark).names(self.path)
            if name.endswith(suffix)
        ]

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .options(inferSchema="true")
            .options(**self.options)
        )
        return reader.load(self.location(table), schema=self.schemas.get(table))

    def append(self, rows: DataFrame, table: str) -> None:
        self._write(rows, self.location(table))

    def append_once(self, rows: DataFrame, table: str, writer_id: str) -> bool:
        """Append idempotently: stage the rows, then move the files into the table. Each file can move only once."""
        files = Files(self.spark)
        location = self.location(table)
        staging_path, is_new = files.write_once(
            f"{self.path}/{INCOMING}/{table}/{writer_id}", partial(self._write, rows)
        )
        for name in files.names(staging_path):
            files.move(f"{staging_path}/{name}", f"{location}/{name}")
        self.spark.catalog.refreshByPath(location)
        return is_new

    def replace(self, rows: DataFrame, table: str) -> None:
        """Write the rows to a staging folder, then archive the existing table and move the new folder into place."""
        files = Files(self.spark)
        location = self.location(table)
        version_dir = f"{table}/{uuid.uuid4().hex}"
        self._write(rows, f"{self.path}/{INCOMING}/{version_dir}")
        if files.exists(location):
            files.move(location, f"{self.path}/{REPLACED}/{version_dir}")
        files.move(f"{self.path}/{INCOMING}/{version_dir}", location)
        self.spark.catalog.refreshByPath(location)

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.format(self.file_format).options(**self.options).mode("append").save(
            folder
        )


class CatalogStore(Store):
    """Store backed by one database in the session catalog. If ``path`` is set, new tables store their files there.

    Dropping a table would delete its files, so a replaced table is renamed with a 'replaced__' prefix instead.
    """

    def __init__(
        self, spark: SparkSession, database: str = "default", path: str | None = None
    ):
        super().__init__(spark)
        self.database = require_non_empty(database, "database")
        self.path = path

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{quoted(require_non_empty(table, 'table name'))}"

    def tables(self) -> list[str]:
        table_names = [
            table.name
            for table in self.spark.catalog.listTables(self.database)
            if not table.isTemporary
        ]
        return sorted(
            name
            for name in table_names
            if not name.startswith(("incoming__", "replaced__"))
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def append(self, rows: DataFrame, table: str) -> None:
        writer = rows.write.mode("append")
        if self.path and not self.spark.catalog.tableExists(self._qualified(table)):
            writer = writer.option("path", f"{self.path}/{uuid.uuid4().hex}")
        writer.saveAsTable(self._qualified(table))

    def replace(self, rows: DataFrame, table: str) -> None:
        """Write the rows to a staging table, then archive the existing table and rename the new one to replace it."""
        target_table = self._qualified(table)
        version_name = f"{table}_{uuid.uuid4().hex}"
        self.append(rows, f"incoming__{version_name}")
        if self.spark.catalog.tableExists(target_table):
            self.spark.sql(
                f"ALTER TABLE {target_table} RENAME TO {self._qualified(f'replaced__{version_name}')}"
            )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(f'incoming__{version_name}')} RENAME TO {target_table}"
        )
