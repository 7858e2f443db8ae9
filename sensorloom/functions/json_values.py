"""Strictly typed access to semi-structured JSON. Text is parsed once into a variant, from which fields are extracted.

A field of the wrong type yields null without affecting other fields. For example, the string "12" is not a number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, with_expensive_columns

_END_SENTINEL = "end-of-document-7c1e52d9"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def with_parsed_json(df: DataFrame, json_col: str | Column, name: str) -> DataFrame:
    """Parse ``json_col`` into a variant column called ``name``, which is null for malformed JSON.

    Spark's parser ignores anything after the first complete value. To reject trailing content, the text is parsed as
    the first element of an array and accepted only if a sentinel directly follows it. Duplicate object keys resolve to
    the last value, which Spark can only enable session-wide; see ``session.allow_duplicate_json_keys``.
    """
    value_and_sentinel = F.from_json(
        F.concat(F.lit("["), column(json_col), F.lit(f',"{_END_SENTINEL}"]')),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = with_expensive_columns(df, {"_pair": value_and_sentinel})
    has_sentinel = f"try_variant_get(get(_pair, 1), '$', 'string') = '{_END_SENTINEL}'"
    return parsed_df.withColumn(
        name, F.expr(f"if({has_sentinel}, _pair[0], NULL)")
    ).drop("_pair")


def get_json_path(value: Column, *path: str | int) -> Column:
    """Return the variant at a path of case-sensitive keys and array indices, or null if the path does not exist."""
    for segment in path:
        if isinstance(segment, int):
            value = F.try_variant_get(value, f"$[{segment}]", "variant")
        elif segment and not set(segment) & set('"?'):
            value = F.try_variant_get(value, f'$["{segment}"]', "variant")
        else:
            value = F.try_element_at(members(value), F.lit(segment))
    return value


def members(value: Column) -> Column:
    """Extract a JSON object as a map of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def as_variant_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_missing_or_null(value: Column) -> Column:
    """Check whether a key is missing or holds JSON null."""
    return value.isNull() | F.is_variant_null(value)


def _cast_variant(value: Column, data_type: str, *source_types: str) -> Column:
    return F.when(
        F.schema_of_variant(value).isin(*source_types),
        F.try_variant_get(value, "$", data_type),
    )


def number(value: Column) -> Column:
    """Extract a JSON number as a double. Booleans and strings are excluded first because Spark would coerce them."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        F.try_variant_get(value, "$", "double"),
    )


def integer(value: Column) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _cast_variant(value, "bigint", "BIGINT")


def string(value: Column) -> Column:
    return _cast_variant(value, "string", "STRING")


def boolean(value: Column) -> Column:
    return _cast_variant(value, "boolean", "BOOLEAN")


def strings(value: Column) -> Column:
    """Extract a JSON array that contains only non-null strings."""
    items = _cast_variant(value, "array<string>", "ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(F.forall(items, F.isnotnull), items)


def json_list(value: Column) -> Column:
    """Serialize an array to a JSON string, or return null for any other type."""
    return F.when(as_variant_array(value).isNotNull(), F.to_json(value))


def number_or_numeric_text(value: Column) -> Column:
    """Extract a double from a JSON number or from a string containing only a plain decimal number."""
    text = string(value)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")).otherwise(
        number(value)
    )
