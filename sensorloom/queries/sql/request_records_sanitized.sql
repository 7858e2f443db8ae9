-- The records of all requests as typed columns.
WITH lists AS (
    SELECT request_id, body -> '$.data[*]' AS records
    FROM (SELECT request_id, CASE WHEN json_valid(request_json) THEN request_json::JSON END AS body
          FROM prediction_requests)
    WHERE json_type(body, '$.data') = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$.data[*]'))
)
SELECT request_id, (place - 1)::INT AS record_index,
       CASE WHEN json_type(doc, '/Serial Number') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '/Serial Number' AS BIGINT) END AS Serial_Number,
       CASE WHEN json_type(doc, '/UTC') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '/UTC' AS BIGINT) END AS UTC,
       CASE WHEN json_type(doc, '/Temperature[C]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/Temperature[C]')::DOUBLE END AS Temperature_C_,
       CASE WHEN json_type(doc, '/Humidity[%]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/Humidity[%]')::DOUBLE END AS Humidity_P_,
       CASE WHEN json_type(doc, '/TVOC[ppb]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/TVOC[ppb]')::DOUBLE END AS TVOC_ppb_,
       CASE WHEN json_type(doc, '/eCO2[ppm]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/eCO2[ppm]')::DOUBLE END AS eCO2_ppm_,
       CASE WHEN json_type(doc, '/Raw H2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/Raw H2')::DOUBLE END AS Raw_H2,
       CASE WHEN json_type(doc, '/Raw Ethanol') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/Raw Ethanol')::DOUBLE END AS Raw_Ethanol,
       CASE WHEN json_type(doc, '/Pressure[hPa]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/Pressure[hPa]')::DOUBLE END AS Pressure_hPa_,
       CASE WHEN json_type(doc, '/PM1.0') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/PM1.0')::DOUBLE END AS PM1_0,
       CASE WHEN json_type(doc, '/PM2.5') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/PM2.5')::DOUBLE END AS PM2_5,
       CASE WHEN json_type(doc, '/NC0.5') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/NC0.5')::DOUBLE END AS NC0_5,
       CASE WHEN json_type(doc, '/NC1.0') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/NC1.0')::DOUBLE END AS NC1_0,
       CASE WHEN json_type(doc, '/NC2.5') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '/NC2.5')::DOUBLE END AS NC2_5,
       CASE WHEN json_type(doc, '/CNT') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '/CNT' AS BIGINT) END AS CNT
FROM (SELECT request_id, generate_subscripts(records, 1) AS place, unnest(records) AS doc FROM lists)
