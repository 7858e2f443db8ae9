"""Copy the stored tables and add edge-case rows. All added rows, including the malformed JSON, are synthetic."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


STALLED_AT = _time("2025-03-10 12:00")

ATTRIBUTES = [
    ' \n{"battery": 7, "battery": 8.5}\t',
    '{"battery": 1} trailing',
    '{"battery": 1}, {"battery": 2}',
    '{"Battery": 3, "signal": 4, "firmware": 2.4, "flags": ["a", 1], "diag": {"code": 1}}',
    '{"battery": true, "signal": {"rssi": "-70", "band": ""}, "flags": ["a", null]}',
    '{"calibration": {"pm": {"gain": 1e2}}}',
    '{"battery": 123456789012345678901234567890, "flags": [], "diag": "caf\\u00e9 \\"x\\"", "other": {}}',
    "{'battery': 1}",
    '{"flags": "fan", "signal": [{"rssi": 1}]}',
    '"text"',
    "null",
    "",
]

DOCUMENTS = [
    '{"_id": {"$oid": "1"}, "station": "X", "TimeInstant": 1740000000.5, "PM10": "12.5", "PM2.5": " 3"}',
    '{"station": "X", "TimeInstant": 30000000000, "PM10": "1e3", "PM2.5": true}',
    '{"a": {"_id": 1, "b": {"c": {"d": null}}}}',
    '{"station": "x", "TimeInstant": 30000000001, "a.b": 1, "a": {"b": 2}, "empty": {}, "list": [{"hidden": [1]}]}',
    '{"station": "Y", "TimeInstant": 253402300800000, "odd `key`, <b>: x": 1, "": 2, "7": 3, "größe": 4}',
    '{"station": "Y", "TimeInstant": -5, "PM10": 150}',
    '{"station": "Y", "TimeInstant": "2025-02-30T10:00:00", "PM10": "150"}',
    '{"station": "Y", "TimeInstant": "2025-03-01"}',
    '{"station": "Y", "TimeInstant": "1740000000"}',
    '{"station": "Y", "TimeInstant": "2025-03-01T25:00:00"}',
    '{"station": "Z", "TimeInstant": "2025-04-01 03:00:00.123456789-02:30", "PM10": 1e3, "address": {"district": 5}}',
    '{"station": "", "TimeInstant": "2025-03-09T02:30:00", "PM10": -0.5}',
    '{"station": 5, "TimeInstant": 1740000000}',
    '{"Station": "X", "PM10": 101} x',
    '[{"station": "X", "PM10": 500}]',
    "{}",
    "",
]

REQUESTS = [
    {
        "data": [
            {
                "UTC": 1.5,
                "CNT": 2**63,
                "Serial Number": -(2**63),
                "PM2.5": "7",
                "pm1.0": 1,
                "Raw H2": True,
            }
        ]
    },
    {"data": [{}, {"UTC": 1740000000, "Temperature[C]": 1e1}], "days_to_predict": 3},
    {"data": [{"UTC": 5}, 5]},
    {"data": [{"UTC": 5}, None]},
    {"data": {"UTC": 5}},
    {"data": [{"UTC": 5}], "days_to_predict": 2.0},
    {"data": [{"UTC": 5}], "days_to_predict": True},
    {"data": [{"UTC": 5}, {"UTC": 5}], "days_to_predict": -2},
    [{"data": [{"UTC": 5}]}],
]

HORIZONS = [
    ("1h,1h, 2D ,,0h,007,10000h,5m,-1h,1.5h", [1.0, NAN, INF, 4.0, 5.0, None]),
    ("9999d", [1.0, 2.0]),
    ("\t1h,6h\n,1d", [1.0, 2.0, -INF]),
    ("", []),
    ("", [1.0]),
    (None, None),
]


def _edge_case_air_readings(n_source_rows: int) -> list[dict]:
    defaults = {
        "pm10": 50.0,
        "pm2_5": 25.0,
        "co2": 600.0,
        "temperature": 20.0,
        "humidity": 50.0,
        "aqi": 60.0,
    }
    defaults |= {
        "station_id": 1000,
        "dateissuedutc": STALLED_AT,
        "received_at": STALLED_AT,
        "aqi_level": "Fair",
    }
    cases = [
        {"pm10": INF, "pm2_5": -INF, "co2": NAN, "aqi": INF},
        {"pm10": -3.0, "pm2_5": INF, "co2": INF, "humidity": -INF, "aqi_level": ""},
        {"station_id": -1, "dateissuedutc": None, "aqi_level": "Übel"},
        {
            "station_id": 7,
            "dateissuedutc": _time("2025-03-03 00:00"),
            "received_at": _time("2025-03-03 02:00"),
        },
        {
            "station_id": 8,
            "dateissuedutc": _time("2025-03-15 23:59:59.999999"),
            "received_at": _time("2025-03-30 14:30"),
        },
        {
            "station_id": 8,
            "dateissuedutc": _time("2025-03-15 23:59:59.999001"),
            "pm10": 100.0,
            "co2": 1000.0,
        },
        {
            "station_id": 9,
            "dateissuedutc": _time("2024-12-29 23:30"),
            **dict.fromkeys(["pm10", "pm2_5", "co2"], 0.0),
        },
        *[{"station_id": 10, "attrs": text} for text in ATTRIBUTES],
        # Simulate a stuck sensor with a frozen timestamp: a third of all rows are identical except for their IDs.
        *[{}] * (n_source_rows // 2),
    ]
    return [
        {"reading_id": i - 5, **defaults, **overrides}
        for i, overrides in enumerate(cases)
    ]


def _edge_case_rows(table_name: str, source_table: pa.Table) -> list[dict]:
    base_row = source_table.slice(0, 1).to_pylist()[0]
    if table_name == "air_readings":
        return _edge_case_air_readings(source_table.num_rows)
    if table_name == "smoke_readings":
        cases = [
            {"pm2_5": INF, "temperature_c": -INF},
            {"fire_alarm": 2},
            {"device_id": 1, "utc": None},
        ]
        cases += [
            {"device_id": 2, "utc": 0, "fire_alarm": 1},
            {"device_id": 2, "utc": -60, "tvoc_ppb": None},
        ]
        return [
            {**base_row, "serial_number": i, **overrides}
            for i, overrides in enumerate(cases)
        ] + [base_row] * 300
    if table_name == "stations":
        return [
            {
                "station_id": 8,
                "station_name": '🌫, "x"' * 10,
                "district": "null",
                "site_type": "Unknown",
            }
        ]
    if table_name == "sensor_documents":
        air_row = {**base_row, "collection_name": "air"}
        return [
            {**air_row, "doc_key": f"odd-{i}", "doc_json": text}
            for i, text in enumerate(DOCUMENTS)
        ]
    if table_name == "prediction_requests":
        return [
            {**base_row, "request_id": -i, "request_json": json.dumps(body)}
            for i, body in enumerate(REQUESTS, 1)
        ]
    if table_name == "horizon_outputs":
        return [
            {**base_row, "output_id": -i, "horizons": h, "predictions": p}
            for i, (h, p) in enumerate(HORIZONS, 1)
        ]
    if table_name == "saved_forecasts":
        forecast_key = {
            "station_id": 8,
            "dateissuedutc": _time("2025-03-15 23:59:59.999001"),
            "run_id": "Unknown",
        }
        cases = [
            forecast_key,
            {**forecast_key, "run_id": None, "prediction": INF},
            {"station_id": 1000, "dateissuedutc": STALLED_AT},
        ]
        return [{**base_row, **overrides} for overrides in cases] + [base_row] * 300
    if table_name == "training_runs":
        cases = [
            {"run_id": "Ä", "steps": [None, {"outcome": "FAILED"}]},
            {"run_id": "", "steps": None},
        ]
        return [{**base_row, **overrides} for overrides in cases]
    if table_name == "run_metrics":
        return [
            {**base_row, "metric_value": value, "metric_step": 99}
            for value in (INF, NAN, None)
        ]
    if table_name == "alert_rules":
        rule = {
            "rule_set": "ties",
            "rule_order": 0,
            "feature": "pm10",
            "comparison": ">=",
        }
        threshold_labels = [(-INF, 5), (INF, None), (NAN, 7), (50.0, 0)]
        return [
            {**rule, "rule_id": rule_id, "threshold": threshold, "rule_label": label}
            for rule_id, (threshold, label) in enumerate(threshold_labels, 100)
        ]
    if table_name == "dashboard_charts":
        filters = [None, {"col": "notes", "val": "x"}, {"col": "aqi_level", "val": " "}]
        line_chart = {
            "chart_id": -1,
            "y_axis_cols": [None, "PM10", "station_id", "aqi"],
            "text_filters": filters,
        }
        pie_chart = {
            "chart_id": 101,
            "chart_type": "pie",
            "x_axis_col": "site_type",
            "y_axis_cols": [None, "pm10"],
        }
        return [
            {**base_row, **line_chart},
            {**base_row, **pie_chart},
            {**base_row, "chart_id": 102, "time_grain": "DAY"},
        ]
    return []


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    for path in Path(source_dir).glob("*.parquet"):
        source_table = pq.read_table(path)
        edge_case_table = pa.Table.from_pylist(
            _edge_case_rows(path.stem, source_table), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]), target_dir / path.name
        )
    return str(target_dir)
