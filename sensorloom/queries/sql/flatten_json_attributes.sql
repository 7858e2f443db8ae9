-- The device attributes as typed columns. Of a repeated key, the last counts.
WITH objects AS (
    SELECT reading_id, CASE WHEN json_valid(attrs) THEN CASE WHEN json_type(attrs) = 'OBJECT' THEN attrs END END AS text
    FROM air_readings
), last_members AS (
    SELECT reading_id, key, arg_max(value, id) AS value FROM objects, json_each(text) GROUP BY ALL
), rebuilt AS (
    SELECT reading_id, json_group_object(key, value) AS members FROM last_members GROUP BY ALL
), documents AS (
    SELECT reading_id, coalesce(members, text::JSON) AS doc FROM objects LEFT JOIN rebuilt USING (reading_id)
)
SELECT reading_id, coalesce(json_type(doc) = 'OBJECT', false) AS parsed,
       CASE WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.battery')::DOUBLE END AS attrs_battery,
       CASE WHEN json_type(doc, '$.signal.rssi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.signal.rssi')::DOUBLE END AS attrs_signal_rssi,
       CASE WHEN json_type(doc, '$.signal.band') = 'VARCHAR' THEN doc ->> '$.signal.band' END AS attrs_signal_band,
       CASE WHEN json_type(doc, '$.firmware') = 'VARCHAR' THEN doc ->> '$.firmware' END AS attrs_firmware,
       CASE WHEN json_type(doc, '$.flags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.flags[*]'))
            THEN doc ->> '$.flags[*]' END AS attrs_flags,
       CASE WHEN json_type(doc, '$.calibration.pm.gain') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.calibration.pm.gain')::DOUBLE END AS attrs_calibration_pm_gain,
       CASE WHEN json_type(doc, '$.diag') = 'VARCHAR' THEN doc ->> '$.diag' END AS attrs_diag
FROM documents
