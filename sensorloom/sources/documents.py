"""Collections of schemaless JSON documents, queried with MongoDB-style filters such as ``{"PM10": {"$gt": 100}}``."""

import json
import logging
import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorloom.functions import json_values
from sensorloom.functions.columns import with_expensive_columns
from sensorloom.functions.times import from_epoch, from_iso
from sensorloom.operators.json_fields import detect_json_fields
from sensorloom.sources.folders import FolderStore
from sensorloom.sources.store import Store
from sensorloom.storage import Files, materialize
from sensorloom.validation import require_non_empty

log = logging.getLogger(__name__)

DOCUMENT_ID_FIELD = "_id"

Filter = Mapping[str, Any]

_COMPARISON_OPERATORS = {
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
    "$eq": operator.eq,
}


def with_sender_and_time(
    parsed_df: DataFrame, document: Column, sender_field: str, time_field: str
) -> DataFrame:
    """Add ``station`` (string values only) and ``measured_at`` (parsed from a positive epoch or an ISO string)."""
    raw_time = json_values.get_json_path(document, time_field)
    extracted_df = parsed_df.withColumns(
        {"_epoch": json_values.number(raw_time), "_iso": json_values.string(raw_time)}
    )
    epoch = F.col("_epoch")
    new_cols = {
        "station": json_values.string(
            json_values.get_json_path(document, sender_field)
        ),
        "measured_at": F.when(epoch > 0, from_epoch(epoch)).otherwise(
            from_iso(F.col("_iso"))
        ),
    }
    return with_expensive_columns(extracted_df, new_cols).drop("_epoch", "_iso")


def _compare(value: Column, op: str, operand: Any) -> Column:
    """Build the predicate for one filter operator. Types are not coerced: the string "120" is not greater than 100."""
    if op == "$exists":
        return value.isNotNull() == bool(operand)
    if op == "$in":
        return reduce(
            operator.or_,
            [_compare(value, "$eq", candidate) for candidate in operand],
            F.lit(False),
        )
    if op in ("$ne", "$nin"):
        return ~_compare(value, "$eq" if op == "$ne" else "$in", operand)
    if op == "$eq" and operand is None:
        return json_values.is_missing_or_null(value)
    if op == "$regex":
        return F.coalesce(json_values.string(value).rlike(operand), F.lit(False))
    extractors = {
        bool: json_values.boolean,
        int: json_values.number,
        float: json_values.number,
        str: json_values.string,
    }
    if op not in _COMPARISON_OPERATORS or type(operand) not in extractors:
        raise ValueError(f"Unsupported document filter {op}: {operand!r}")
    return F.coalesce(
        _COMPARISON_OPERATORS[op](extractors[type(operand)](value), operand),
        F.lit(False),
    )


def matches(document: Column, query_filter: Filter | None) -> Column:
    """Check that a parsed document is an object matching the filter. Dotted keys can also refer to nested fields."""
    conditions = [json_values.is_object(document)]
    for key, criteria in (query_filter or {}).items():
        if key in ("$and", "$or"):
            logical_op = operator.and_ if key == "$and" else operator.or_
            conditions.append(
                reduce(logical_op, [matches(document, clause) for clause in criteria])
            )
            continue
        value = F.coalesce(
            json_values.get_json_path(document, key),
            json_values.get_json_path(document, *key.split(".")),
        )
        comparisons = criteria if isinstance(criteria, Mapping) else {"$eq": criteria}
        conditions += [
            _compare(value, op, operand) for op, operand in comparisons.items()
        ]
    return reduce(operator.and_, conditions)


def _parse_query(query: str | Filter) -> tuple[str, Filter]:
    """Return ``(collection, filter)`` from a collection name or a mapping with those keys."""
    if isinstance(require_non_empty(query, "query"), str):
        return query, {}
    return (
        require_non_empty(query.get("collection"), "collection"),
        query.get("filter") or {},
    )


def to_json_line(
    document: Column, extra_fields: Mapping[str, Column] | None = None
) -> Column:
    """Serialize a parsed document to one JSON line, dropping ``_id`` and adding ``extra_fields``."""
    extra_fields = extra_fields or {}
    fields = F.map_filter(
        json_values.members(document),
        lambda key, _: ~key.isin(DOCUMENT_ID_FIELD, *extra_fields),
    )
    extra_maps = [
        F.create_map(F.lit(name), value.cast("variant"))
        for name, value in extra_fields.items()
    ]
    return F.to_json(F.map_concat(fields, *extra_maps)).alias("value")


def _flatten_documents(lines_df: DataFrame) -> DataFrame:
    """Flatten documents into one typed column per leaf field in any document, named by its path joined with '_'."""
    materialized_df = materialize(lines_df)
    fields = detect_json_fields(materialized_df)
    leaf_cols = [
        field.read(F.col("document")).alias(field.name.removeprefix("value_"))
        for field in fields
    ]
    return json_values.with_parsed_json(materialized_df, "value", "document").select(
        *leaf_cols
    )


class _TextFolderStore(FolderStore):
    """Store backed by folders of text files, with one row per line in the ``value`` column."""

    def location(self, table: str) -> str:
        return f"{self.path}/{require_non_empty(table, 'collection')}"


class DocumentStore(Store):
    """Store with one subfolder of JSON Lines files per collection. ``raw`` exposes them as unparsed text."""

    remembers_writers = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.raw = _TextFolderStore(spark, path, "text")

    def tables(self) -> list[str]:
        return Files(self.spark).names(self.raw.path)

    def lines(self, collection: str) -> DataFrame:
        """Read the collection's raw lines into the ``value`` column."""
        return self.raw.read(collection)

    def find(
        self,
        collection: str,
        query_filter: Filter | None = None,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Return matching documents as JSON lines without ``_id``. ``observation`` counts ``malformed`` lines."""
        document = F.col("document")
        parsed_df = json_values.with_parsed_json(
            self.lines(collection), "value", "document"
        )
        if observation is not None:
            parsed_df = parsed_df.observe(
                observation,
                F.count_if(~json_values.is_object(document)).alias("malformed"),
            )
        return parsed_df.filter(matches(document, query_filter)).select(
            to_json_line(document)
        )

    def copy(
        self, collection: str, query_filter: Filter | None, target_collection: str
    ) -> int:
        """Overwrite ``target_collection`` with the matching documents. Return the number of malformed lines skipped."""
        observation = Observation()
        self.raw.replace(
            self.find(collection, query_filter, observation), target_collection
        )
        malformed_count = observation.get.get("malformed", 0)
        if malformed_count:
            log.warning(
                "Skipped %d malformed lines of collection %s",
                malformed_count,
                collection,
            )
        return malformed_count

    def query(self, query: str | Filter) -> DataFrame:
        return _flatten_documents(self.find(*_parse_query(query)))

    def read(self, table: str) -> DataFrame:
        return self.query(table)

    def append(self, rows: DataFrame, table: str) -> None:
        self.raw.append(_to_json_lines(rows), table)

    def append_once(self, rows: DataFrame, table: str, writer_id: str) -> bool:
        return self.raw.append_once(_to_json_lines(rows), table, writer_id)

    def replace(self, rows: DataFrame, table: str) -> None:
        self.raw.replace(_to_json_lines(rows), table)


def _to_json_lines(rows: DataFrame) -> DataFrame:
    return rows.select(F.to_json(F.struct("*"), {"timeZone": "UTC"}).alias("value"))


class MongoStore(Store):
    """MongoDB store with filter pushdown. The MongoDB Spark connector must be on Spark's classpath.

    Documents are fetched whole as JSON, because the connector infers its schema from a sample and can miss rare fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str = "mongodb://localhost:27017",
        database: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.options = {
            **(options or {}),
            "connection.uri": uri,
            "database": require_non_empty(database, "database"),
        }

    def tables(self) -> list[str]:
        client = self.spark._jvm.com.mongodb.client.MongoClients.create(
            self.options["connection.uri"]
        )
        try:
            return sorted(
                client.getDatabase(self.options["database"])
                .listCollectionNames()
                .iterator()
            )
        finally:
            client.close()

    def read_options(self, query: str | Filter) -> dict[str, str]:
        collection, query_filter = _parse_query(query)
        pipeline = [
            {"$match": query_filter},
            {"$unset": DOCUMENT_ID_FIELD},
            {"$replaceWith": {"value": "$$ROOT"}},
        ]
        return {
            **self.options,
            "collection": collection,
            "aggregation.pipeline": json.dumps(pipeline),
        }

    def query(self, query: str | Filter) -> DataFrame:
        return _flatten_documents(
            self.spark.read.load(
                format="mongodb", schema="value string", **self.read_options(query)
            )
        )

    def read(self, table: str) -> DataFrame:
        return self.query(table)

    def append(self, rows: DataFrame, table: str) -> None:
        rows.write.save(
            format="mongodb",
            mode="append",
            collection=require_non_empty(table, "table name"),
            **self.options,
        )

    def replace(self, rows: DataFrame, table: str) -> None:
        options = {**self.options, "collection": require_non_empty(table, "table name")}
        materialize(rows).write.save(format="mongodb", mode="overwrite", **options)
