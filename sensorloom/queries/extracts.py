"""Ingestion queries: SQL extracts, catalog inventory, JSON documents, requests and device attributes."""

from pyspark.sql import DataFrame, SparkSession

from sensorloom.functions import json_values
from sensorloom.operators.freshness import freshness
from sensorloom.operators.json_fields import (
    declare_fields,
    discover_fields,
    flatten_selected_paths,
    find_json_object_columns,
    with_json_fields,
)
from sensorloom.operators.partitioning import spread
from sensorloom.queries.tables import RECORD_FIELDS, REPORT_TIME, read_json_table
from sensorloom.sources.documents import DOCUMENT_ID_FIELD, with_sender_and_time
from sensorloom.sources.folders import FolderStore
from sensorloom.sources.naming import sanitize_columns
from sensorloom.sources.requests import parse_requests, request_records
from sensorloom.storage import new_folder_path

STATION_DAYS_SQL = """
WITH readings AS (
    SELECT station_id, dateissuedutc,
           date_from_unix_date(int(floor(unix_seconds(dateissuedutc) / 86400))) AS reading_day,
           CASE WHEN abs(pm10) < double('inf') THEN pm10 END AS pm10
    FROM air_readings
    WHERE dateissuedutc IS NOT NULL
), days AS (
    SELECT station_id, reading_day, count(*) AS n_readings, count(DISTINCT dateissuedutc) AS n_times,
           avg(pm10) AS mean_pm10, max(pm10) AS max_pm10
    FROM readings
    GROUP BY station_id, reading_day
)
SELECT station_id, reading_day, district, n_readings, n_times, mean_pm10, max_pm10,
       CASE WHEN max_pm10 IS NOT NULL
            THEN rank() OVER (PARTITION BY district, reading_day ORDER BY max_pm10 DESC) END AS district_rank
FROM days LEFT JOIN stations USING (station_id)
"""

CUSTOMER_FEATURES_SQL = """
WITH order_lines AS (
    SELECT l_orderkey, count(*) AS n_lines, count_if(l_returnflag = 'R') AS n_returned,
           sum(l_extendedprice * (1 - l_discount))
               FILTER (WHERE abs(l_extendedprice) < double('inf') AND abs(l_discount) < double('inf')) AS revenue
    FROM lineitem
    GROUP BY l_orderkey
), customer_orders AS (
    SELECT o_custkey, count(*) AS n_orders, CAST(max(o_orderdate) AS DATE) AS last_order,
           sum(n_lines) AS n_lines, sum(n_returned) AS n_returned, sum(revenue) AS revenue
    FROM orders LEFT JOIN order_lines ON l_orderkey = o_orderkey
    GROUP BY o_custkey
)
SELECT c_custkey, n_name, coalesce(n_orders, 0) AS n_orders, last_order, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_returned, 0) AS n_returned, coalesce(revenue, 0) AS net_revenue
FROM customer
LEFT JOIN customer_orders ON o_custkey = c_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
"""

DEVICE_ATTRIBUTES = {
    "battery": "number",
    "signal.rssi": "number",
    "signal.band": "string",
    "firmware": "string",
    "flags": "strings",
    "calibration.pm.gain": "number",
    "diag": "string",
}


def sql_extract_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Extract daily station aggregates with SQL, ranking stations by peak PM10 within each district and day."""
    return FolderStore(spark, folder).query(STATION_DAYS_SQL)


def sql_extract_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a feature table with one row per customer by joining four tables in SQL."""
    return FolderStore(spark, folder).query(CUSTOMER_FEATURES_SQL)


def catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns and sizes of the sensor tables to help select features and a target."""
    return FolderStore(spark, folder).inventory(
        ["air_readings", "smoke_readings", "stations", "saved_forecasts"]
    )


def document_field_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every field in the stored documents, reporting how often it is numeric and when it first appeared."""
    documents = read_json_table(spark, folder, "sensor_documents")
    return discover_fields(
        documents,
        "doc_json",
        ["collection_name"],
        "stored_at",
        ignore=[DOCUMENT_ID_FIELD],
    )


def station_freshness_from_documents(
    spark: SparkSession, folder: str, now: str = REPORT_TIME
) -> DataFrame:
    """Compute data freshness per station from timestamps stored as strings, epoch seconds or epoch milliseconds."""
    documents = spread(read_json_table(spark, folder, "sensor_documents"))
    parsed = json_values.with_parsed_json(documents, "doc_json", "document")
    readings = with_sender_and_time(
        parsed, parsed.document, "station", "TimeInstant"
    ).dropna(subset="station")
    return freshness(
        readings, readings.measured_at, now, ["station"]
    ).withColumnRenamed("n_rows", "n_docs")


def request_records_sanitized(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all request records into a typed table and save it with database-safe column names."""
    requests = parse_requests(
        read_json_table(spark, folder, "prediction_requests"), "request_json"
    )
    store = FolderStore(spark, new_folder_path(spark, "request-records"))
    store.append(
        sanitize_columns(
            request_records(requests, ["request_id"], RECORD_FIELDS), "strict"
        ),
        "records",
    )
    return store.read("records")


def flatten_json_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each reading's JSON device attributes into typed columns."""
    readings = read_json_table(spark, folder, "air_readings")
    fields = declare_fields("attrs", DEVICE_ATTRIBUTES)
    flat = flatten_selected_paths(
        readings, find_json_object_columns(readings), DEVICE_ATTRIBUTES
    )
    # Union with an empty DataFrame to keep the schema stable even if no reading has any attributes.
    flat = flat.unionByName(
        with_json_fields(readings.limit(0), fields, flag_objects=True),
        allowMissingColumns=True,
    )
    return flat.selectExpr(
        "reading_id",
        "attrs_parsed IS TRUE AS parsed",
        *[field.name for field in fields]
    )
