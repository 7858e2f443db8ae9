"""Versioned tables with atomic commits and idempotent writes.

Spark writes every change to a new folder. A numbered JSON manifest then lists the table's data folders and each
writer's last committed sequence number. Nothing is overwritten or deleted: a crash leaves the previous version
intact, and readers of an older version are unaffected. Only one job may write to a table at a time; a concurrent
writer fails on commit.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorloom.functions.columns import columns
from sensorloom.operators.small_tables import collect_small
from sensorloom.sources.store import Store
from sensorloom.storage import Files
from sensorloom.validation import require_non_empty

MAX_PARTITIONS = 1_000_000

_PARTITION_COLUMN = "table_part"

Progress = tuple[str, int]


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: its schema, data folders and each writer's last committed sequence number."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def has_seen(self, progress: Progress | None) -> bool:
        return (
            progress is not None
            and progress[0] in self.progress
            and self.progress[progress[0]] >= progress[1]
        )

    def folders_of(self, parts: Iterable[int]) -> list[str]:
        partition_names = {f"{_PARTITION_COLUMN}={partition}" for partition in parts}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by a non-null integer expression.

    Writes may pass ``progress``, a writer ID and an increasing sequence number; those already committed are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = require_non_empty(path, "table's path").rstrip("/")
        self._files = Files(spark)

    def version(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so exponential search avoids a full listing."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._version_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            Version(**json.loads(self._files.read(self._version_path(latest))))
            if latest
            else Version()
        )

    def exists(self) -> bool:
        return self._files.exists(self._version_path(1))

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the entire table, or only the partitions listed in ``parts``."""
        if not self.exists():
            raise ValueError(f"There is no table at {self.path}")
        version = self.version()
        return self._load(
            version, version.folders if parts is None else version.folders_of(parts)
        )

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows with schema evolution. New columns are null in existing rows."""
        version = self.version()
        if not version.has_seen(progress):
            schema = _merge_schemas(version.schema, rows.schema)
            self._commit(
                version, schema, [*version.folders, self._write(rows)], progress
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self.version(), rows.schema, [self._write(rows)], None)

    def replace_parts(
        self, rows: DataFrame, partition_expr: Column, parts: Iterable[int]
    ) -> None:
        """Overwrite only the partitions listed in ``parts`` with ``rows``, clearing any that receive no rows."""
        version = self.version()
        self._swap(version, version.folders_of(parts), rows, partition_expr, None)

    def merge(
        self,
        rows: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Upsert ``rows``, rewriting only the affected partitions.

        ``merge_fn`` reduces existing and new rows to one per key. Rows with the same key must share a partition.
        """
        version = self.version()
        if version.has_seen(progress):
            return
        rows.persist()
        try:
            affected_partitions = collect_small(
                rows.select(partition_expr).distinct(), MAX_PARTITIONS, "table parts"
            )
            old_folders = version.folders_of(value for (value,) in affected_partitions)
            combined_df = (
                rows.unionByName(
                    self._load(version, old_folders).select(*columns(rows.columns))
                )
                if old_folders
                else rows
            )
            self._swap(
                version, old_folders, merge_fn(combined_df), partition_expr, progress
            )
        finally:
            rows.unpersist()

    def superseded_folders(self) -> list[str]:
        """Return data folders that the current version no longer references, for cleanup by a retention job."""
        referenced = {folder.partition("/")[0] for folder in self.version().folders}
        return [
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
            if name not in referenced
        ]

    def _load(self, version: Version, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.format("parquet").schema(
            StructType.fromJson(version.schema)
        )
        return reader.option("recursiveFileLookup", True).load(
            [f"{self.path}/data/{name}" for name in folders]
        )

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/data/{folder}")
        return folder

    def _write_parts(self, rows: DataFrame, partition_expr: Column) -> list[str]:
        folder = uuid.uuid4().hex
        path = f"{self.path}/data/{folder}"
        rows.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.parquet(path, partitionBy=_PARTITION_COLUMN)
        return [f"{folder}/{name}" for name in self._files.names(path)]

    def _swap(
        self,
        version: Version,
        old_folders: list[str],
        rows: DataFrame,
        partition_expr: Column,
        progress: Progress | None,
    ) -> None:
        retained_folders = sorted(set(version.folders) - set(old_folders))
        self._commit(
            version,
            rows.schema,
            retained_folders + self._write_parts(rows, partition_expr),
            progress,
        )

    def _commit(
        self,
        previous: Version,
        schema: StructType,
        folders: list[str],
        progress: Progress | None,
    ) -> None:
        progress_by_writer = {
            **previous.progress,
            **dict([progress] if progress else []),
        }
        version = Version(
            previous.number + 1, schema.jsonValue(), folders, progress_by_writer
        )
        self._files.create(
            self._version_path(version.number), json.dumps(asdict(version))
        )

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:012d}.json"


def _merge_schemas(stored_schema: dict | None, new_schema: StructType) -> StructType:
    """Return the stored schema with new columns appended. Raise ``ValueError`` if a column's type has changed."""
    fields = (
        {column.name: column for column in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for column in new_schema:
        stored_type = fields.setdefault(column.name, column).dataType.simpleString()
        if stored_type != column.dataType.simpleString():
            raise ValueError(
                f"Column {column.name!r} is stored as {stored_type}, not {column.dataType.simpleString()}"
            )
    return StructType(list(fields.values()))


class VersionedStore(Store):
    """A folder of versioned Parquet tables."""

    remembers_writers = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = require_non_empty(path, "store's path").rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{require_non_empty(name, 'table name')}"
        )

    def tables(self) -> list[str]:
        return Files(self.spark).names(self.path)

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()

    def append(self, rows: DataFrame, table: str) -> None:
        self.table(table).append(rows)

    def append_once(self, rows: DataFrame, table: str, writer_id: str) -> bool:
        if is_new := not self.table(table).version().has_seen((writer_id, 0)):
            self.table(table).append(rows, (writer_id, 0))
        return is_new

    def replace(self, rows: DataFrame, table: str) -> None:
        self.table(table).replace(rows)
