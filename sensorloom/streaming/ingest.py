"""Ingest a stream of semi-structured JSON documents into a typed table of readings."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions import json_values
from sensorloom.functions.columns import columns
from sensorloom.functions.times import utc_date
from sensorloom.sources.documents import with_sender_and_time
from sensorloom.streaming.output import StreamOutput

READINGS, QUARANTINE = "readings", "quarantine"


@dataclass(frozen=True)
class DocumentLayout:
    """Field mapping for JSON documents.

    ``text`` names the raw JSON column, ``sender`` and ``time`` are JSON keys, and ``measures`` maps output columns
    to JSON keys.
    """

    text: str
    sender: str
    time: str
    measures: Mapping[str, str]


def with_typed_fields(documents: DataFrame, layout: DocumentLayout) -> DataFrame:
    """Add ``station``, ``measured_at``, the measure columns and ``outcome`` ('ok' or the rejection reason)."""
    document = F.col("_document")
    parsed_df = json_values.with_parsed_json(documents, layout.text, "_document")
    measures = {
        name: json_values.number_or_numeric_text(
            json_values.get_json_path(document, key)
        )
        for name, key in layout.measures.items()
    }
    outcome = (
        F.when(~json_values.is_object(document), "malformed")
        .when(F.col("station").isNull(), "no_station")
        .when(F.col("measured_at").isNull(), "bad_time")
        .otherwise("ok")
    )
    keyed_df = with_sender_and_time(parsed_df, document, layout.sender, layout.time)
    return keyed_df.withColumns({**measures, "outcome": outcome}).drop("_document")


def ingest_documents(
    documents: DataFrame, output: StreamOutput, layout: DocumentLayout
) -> list[StreamingQuery]:
    """Append valid documents to ``READINGS``, partitioned by UTC date, and raw invalid documents to ``QUARANTINE``."""
    typed_df = with_typed_fields(documents, layout)
    is_valid = F.col("outcome") == "ok"
    readings_df = (
        typed_df.filter(is_valid)
        .drop(layout.text, "outcome")
        .withColumn("measured_on", utc_date("measured_at"))
    )
    return [
        output.append(readings_df, READINGS, partition_by=["measured_on"]),
        output.append(
            typed_df.filter(~is_valid).select(*columns(documents.columns), "outcome"),
            QUARANTINE,
        ),
    ]
