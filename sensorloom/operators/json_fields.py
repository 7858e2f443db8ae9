"""Discover and flatten the fields in JSON string columns.

Every document is scanned, so rare and late-appearing fields are found too. Spark infers each document's schema, such
as ``OBJECT<a: BIGINT, b: OBJECT<c: STRING>>``, and counts documents per schema; only distinct schemas reach Python.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sensorloom.functions import json_values
from sensorloom.functions.columns import column, columns
from sensorloom.operators.ordering import last_per_key
from sensorloom.operators.partitioning import spread
from sensorloom.operators.small_tables import collect_small
from sensorloom.persistence import persistent
from sensorloom.storage import materialize
from sensorloom.validation import require_one_of

# Maximum number of columns to create from JSON fields. Fields that are not extracted as columns do not count.
MAX_FIELDS = 10_000

READERS = {
    "number": json_values.number,
    "string": json_values.string,
    "boolean": json_values.boolean,
    "strings": json_values.strings,
    "list": json_values.json_list,
}

_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

# Matches one schema token: a type name with an optional key and opening bracket, or a closing bracket.
_SCHEMA_TOKEN_PATTERN = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(<?)|>")


def _parse_leaf_fields(shape: str) -> list[tuple[list[str], str]]:
    """Parse an object's schema string into the path and kind of each leaf field. Arrays are treated as leaves."""
    leaves, path, array_depth = [], [], 0
    for token in _SCHEMA_TOKEN_PATTERN.finditer(shape):
        key, type_name, open_bracket = token.groups()
        if key and key.startswith("`"):
            key = key[1:-1].replace("``", "`")
        if array_depth:
            array_depth += bool(open_bracket) if type_name else -1
        elif type_name is None:
            path.pop()
        elif type_name == "OBJECT":
            path.append(key)
        elif type_name == "ARRAY":
            array_depth = 1
            is_string_array = shape.startswith(("STRING>", "VOID>"), token.end())
            leaves.append(([*path[1:], key], "strings" if is_string_array else "list"))
        else:
            leaves.append(([*path[1:], key], _KINDS.get(type_name, "number")))
    return leaves


def _explode_leaf_fields(shape: str) -> Column:
    parse_leaves_udf = F.udf(
        _parse_leaf_fields,
        "array<struct<path array<string>, kind string>>",
        useArrow=True,
    )
    return F.inline(parse_leaves_udf(shape))


def discover_fields(
    df: DataFrame,
    json_col: str,
    by: Sequence[str],
    time_col: str,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_values``, ``n_numbers``, ``n_nulls`` and ``first_seen`` per group and dotted ``field_path``.

    Only well-formed JSON objects are counted. ``ignore`` lists top-level keys to exclude.
    """
    schemas_df = (
        json_values.with_parsed_json(spread(df), json_col, "_document")
        .groupBy(*columns(by), F.schema_of_variant("_document").alias("_shape"))
        .agg(F.count("*").alias("_count"), F.min(column(time_col)).alias("_seen"))
    )
    objects_df = schemas_df.withColumn(
        "_shape",
        F.when(F.col("_shape").startswith("OBJECT"), F.col("_shape")).otherwise(""),
    )
    leaves_df = objects_df.select("*", _explode_leaf_fields("_shape")).filter(
        ~F.col("path")[0].isin(list(ignore))
    )

    def count_values(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("_count")).otherwise(0))

    return leaves_df.groupBy(
        *columns(by), F.array_join("path", ".").alias("field_path")
    ).agg(
        F.sum("_count").alias("n_values"),
        count_values("number").alias("n_numbers"),
        count_values("null").alias("n_nulls"),
        F.min("_seen").alias("first_seen"),
    )


def find_numeric_paths(
    parsed_df: DataFrame, document_col: str, ignore: Sequence[str] = ()
) -> list[list[str]]:
    """Return the paths that are numeric in any parsed object, skipping arrays and the top-level keys in ``ignore``."""
    leaves_df = (
        parsed_df.select(F.schema_of_variant(document_col).alias("shape"))
        .distinct()
        .select(_explode_leaf_fields("shape"))
    )
    paths_df = (
        leaves_df.filter(
            (F.col("kind") == "number") & ~F.col("path")[0].isin(list(ignore))
        )
        .select("path")
        .distinct()
    )
    return sorted(
        path for (path,) in collect_small(paths_df, MAX_FIELDS, "numeric JSON fields")
    )


@persistent
@dataclass(frozen=True)
class JsonField:
    """A leaf field of a JSON column. Its ``kind`` selects a reader from ``READERS``.

    ``suffix`` disambiguates fields whose column names would collide, such as 'PM10' and 'pm10'.
    """

    source: str
    path: Sequence[str | int]
    kind: str
    suffix: str = ""

    @property
    def name(self) -> str:
        return "_".join([self.source, *map(str, self.path)]) + self.suffix

    def read(self, document: Column) -> Column:
        return READERS[self.kind](json_values.get_json_path(document, *self.path))


def declare_fields(source: str, kinds_by_path: Mapping[str, str]) -> list[JsonField]:
    """Build fields from a mapping of dotted paths to kinds, such as ``{"signal.rssi": "number"}``."""
    return [
        JsonField(source, path.split("."), require_one_of(kind, READERS, "field kind"))
        for path, kind in kinds_by_path.items()
    ]


def _schema_with_array_indexes(document: Column) -> Column:
    """Return a document's schema string, representing a top-level array as an object keyed by element index."""

    def format_entry(element: Column, index: Column) -> Column:
        return F.concat(index.cast("string"), F.lit(": "), F.schema_of_variant(element))

    entries = F.array_join(
        F.transform(json_values.as_variant_array(document), format_entry), ", "
    )
    return F.coalesce(
        F.concat(F.lit("OBJECT<"), entries, F.lit(">")),
        F.schema_of_variant(document),
        F.lit(""),
    )


def _count_leaves(df: DataFrame, string_cols: Sequence[str]) -> list[Row]:
    """Count leaves by ``path`` and ``kind`` in string columns whose most common ``opener`` is a JSON bracket or brace."""
    values_df = spread(df.select(*columns(string_cols))).select(
        F.posexplode(F.array(*columns(string_cols))).alias("source", "text")
    )
    classified_df = values_df.dropna().withColumn(
        "opener", F.regexp_extract("text", r"\A\s*([{\[])", 1)
    )
    parsed_df = json_values.with_parsed_json(
        classified_df, F.when(F.col("opener") != "", F.col("text")), "document"
    )
    schemas_df = materialize(
        parsed_df.groupBy(
            "source",
            "opener",
            _schema_with_array_indexes(F.col("document")).alias("shape"),
        ).count()
    )
    opener_counts_df = schemas_df.groupBy("source", "opener").agg(
        F.sum("count").alias("cells")
    )
    top_opener_df = last_per_key(opener_counts_df, ["source"], ["cells", "opener"])
    leaves_df = schemas_df.select("*", _explode_leaf_fields("shape")).filter(
        F.col("kind") != "null"
    )
    leaf_counts_df = leaves_df.groupBy("source", "opener", "path", "kind").sum("count")
    return sorted(
        collect_small(
            leaf_counts_df.join(top_opener_df, ["source", "opener"], "left_semi"),
            MAX_FIELDS,
            "JSON fields",
        )
    )


def detect_json_fields(
    df: DataFrame, declared_fields: Sequence[JsonField] = ()
) -> list[JsonField]:
    """Infer the leaf fields of every string column that holds mostly JSON objects or mostly JSON arrays.

    Each field gets its most common kind. ``declared_fields`` come first and keep their kind regardless of the data,
    which keeps the table schema stable.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    kind_counts = defaultdict(Counter)
    for source, opener, (root_key, *subpath), kind, count in (
        _count_leaves(df, string_cols) if string_cols else ()
    ):
        kind_counts[
            string_cols[source],
            (int(root_key) if opener == "[" else root_key, *subpath),
        ][kind] += count

    fields = list(declared_fields)
    declared_paths = {(field.source, tuple(field.path)) for field in declared_fields}
    used_names = {
        name.lower()
        for name in [*df.columns, *(field.name for field in declared_fields)]
    }
    used_names |= {f"{name}_parsed".lower() for name in string_cols}
    for (source, path), counts in kind_counts.items():
        if (source, path) not in declared_paths:
            field = JsonField(source, list(path), counts.most_common(1)[0][0])
            while field.name.lower() in used_names:
                field = replace(field, suffix=field.suffix + "_")
            used_names.add(field.name.lower())
            fields.append(field)
    return fields


def with_json_fields(
    df: DataFrame, fields: Sequence[JsonField], flag_objects: bool = False
) -> DataFrame:
    """Add one typed column per field. ``flag_objects`` also adds a ``<source>_parsed`` flag for well-formed objects."""
    if not fields:
        return df
    document_cols = {field.source: f"_{field.source}_document" for field in fields}
    output_cols = {
        field.name: field.read(column(document_cols[field.source])) for field in fields
    }
    if flag_objects:
        output_cols |= {
            f"{source}_parsed": json_values.is_object(column(name))
            for source, name in document_cols.items()
        }
    for source, name in document_cols.items():
        df = json_values.with_parsed_json(df, source, name)
    return df.withColumns(output_cols).drop(*document_cols.values())


def flatten_json(df: DataFrame, declared_fields: Sequence[JsonField] = ()) -> DataFrame:
    """Replace each JSON column with its leaf fields and a ``<column>_parsed`` flag. Plain text columns are unchanged."""
    fields = detect_json_fields(df, declared_fields)
    return with_json_fields(spread(df), fields, flag_objects=True).drop(
        *{field.source for field in fields}
    )


def find_json_object_columns(df: DataFrame) -> list[str]:
    """Return the string columns where any value starts like a JSON object, using one aggregation and no parsing."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    _, *object_flags = df.agg(
        F.count("*"),
        *[F.bool_or(column(name).rlike(r'\A\s*\{\s*["}]')) for name in string_cols],
    ).first()
    return [name for name, has_objects in zip(string_cols, object_flags) if has_objects]


def flatten_selected_paths(
    df: DataFrame, source_cols: Sequence[str], kinds_by_path: Mapping[str, str]
) -> DataFrame:
    """Like ``flatten_json``, but extract only the dotted paths in ``kinds_by_path`` and drop any number of other keys."""
    fields = [
        field
        for source in source_cols
        for field in declare_fields(source, kinds_by_path)
    ]
    return with_json_fields(spread(df), fields, flag_objects=True).drop(*source_cols)
