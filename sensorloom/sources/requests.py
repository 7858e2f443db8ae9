"""Parse scoring request bodies of the form ``{"data": [records], "days_to_predict": 7}``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import json_values
from sensorloom.operators.partitioning import spread
from sensorloom.session import get_shuffle_partitions
from sensorloom.validation import require_one_of

FIELD_READERS = {
    "integer": json_values.integer,
    "number": json_values.number,
    "string": json_values.string,
}

_DAYS_PER_BLOCK = 10_000


def parse_requests(requests_df: DataFrame, body_col: str) -> DataFrame:
    """Parse and validate each request body, adding ``records``, ``days`` and ``problem`` columns.

    ``records`` is null unless ``data`` is an array of objects. ``problem`` is the validation error, or null if valid.
    """
    document = F.col("_document")
    records = F.col("records")
    requested_days = F.col("_asked")
    data_array = json_values.as_variant_array(
        json_values.get_json_path(document, "data")
    )
    parsed_df = (
        json_values.with_parsed_json(spread(requests_df), body_col, "_document")
        .withColumn(
            "records", F.when(F.forall(data_array, json_values.is_object), data_array)
        )
        .withColumn("_asked", json_values.get_json_path(document, "days_to_predict"))
    )
    days = json_values.integer(requested_days)
    validation_error = (
        F.when(~json_values.is_object(document), "the body is not a JSON object")
        .when(records.isNull(), "data is not a list of records")
        .when(F.size(records) == 0, "data is empty")
        .when(
            ~json_values.is_missing_or_null(requested_days) & days.isNull(),
            "days_to_predict is not an integer",
        )
        .when(days >= 2**31, "days_to_predict is out of range")
    )
    return parsed_df.withColumns({"days": days, "problem": validation_error}).drop(
        "_document", "_asked"
    )


def _fields(field_types: Mapping[str, str]) -> list[Column]:
    readers = {
        name: FIELD_READERS[require_one_of(kind, FIELD_READERS, "field kind")]
        for name, kind in field_types.items()
    }
    record = F.col("_record")
    return [
        reader(json_values.get_json_path(record, name)).alias(name)
        for name, reader in readers.items()
    ]


def request_records(
    parsed_df: DataFrame, keep_cols: Sequence[str], field_types: Mapping[str, str]
) -> DataFrame:
    """Explode requests into one row per record, with ``record_index`` and a typed column per ``field_types`` entry."""
    records_df = parsed_df.select(
        *keep_cols, F.posexplode("records").alias("record_index", "_record")
    )
    return records_df.select(*keep_cols, "record_index", *_fields(field_types))


def build_scoring_rows(
    parsed_df: DataFrame, keep_cols: Sequence[str], field_types: Mapping[str, str]
) -> DataFrame:
    """Expand valid requests into scoring rows.

    A request with a forecast horizon yields its last record once per day; any other yields all its records with
    ``day_ahead`` 0. Days are generated in blocks, so long horizons avoid huge arrays and are distributed across tasks.
    """
    days = F.greatest(F.col("days"), F.lit(0))
    valid_df = parsed_df.filter(F.col("problem").isNull()).withColumns(
        {"days": days, "_last": F.size("records") - 1}
    )
    records_df = request_records(valid_df, [*keep_cols, "days", "_last"], field_types)
    scoring_df = records_df.filter(
        (F.col("days") == 0) | (F.col("record_index") == F.col("_last"))
    )
    block_start = F.explode(
        F.sequence(F.least("days", F.lit(1)), "days", F.lit(_DAYS_PER_BLOCK))
    )
    day_offsets = F.sequence(
        "_block", F.least("days", F.col("_block") + _DAYS_PER_BLOCK - 1)
    ).cast("array<int>")
    blocks_df = scoring_df.withColumn("_block", block_start)
    is_multi_block = F.col("days") > _DAYS_PER_BLOCK
    repartitioned_df = blocks_df.filter(is_multi_block).repartition(
        get_shuffle_partitions(parsed_df.sparkSession), *keep_cols, "_block"
    )
    return (
        blocks_df.filter(~is_multi_block)
        .union(repartitioned_df)
        .withColumn("day_ahead", F.explode(day_offsets))
        .drop("days", "_last", "_block")
    )
