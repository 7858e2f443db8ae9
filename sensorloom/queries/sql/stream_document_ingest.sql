-- What becomes of each document: typed fields or a reason.
WITH parsed AS (
    SELECT doc_key, CASE WHEN json_valid(doc_json) THEN doc_json::JSON END AS doc FROM sensor_documents
), fields AS (
    SELECT *, CASE WHEN json_type(doc, '$.station') = 'VARCHAR' THEN doc ->> '$.station' END AS station,
           CASE WHEN json_type(doc, '$.TimeInstant') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.TimeInstant')::DOUBLE END AS epoch,
           CASE WHEN json_type(doc, '$.TimeInstant') = 'VARCHAR' THEN doc ->> '$.TimeInstant' END AS written
    FROM parsed
), timed AS (
    SELECT *, CASE
        WHEN epoch > 0 AND epoch < 253402300800000
            THEN make_timestamp((epoch * CASE WHEN epoch > 3e10 THEN 1e3 ELSE 1e6 END)::BIGINT)
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(written AS TIMESTAMP)
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(written AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS measured_at
    FROM fields
)
SELECT doc_key,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed' WHEN station IS NULL THEN 'no_station'
            WHEN measured_at IS NULL THEN 'bad_time' ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN station END AS station,
       CASE WHEN outcome = 'ok' THEN measured_at END AS measured_at,
       CASE WHEN outcome = 'ok' AND (json_type(doc, '$.PM10') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR regexp_full_match(doc ->> '$.PM10', '[+-]?(\d+\.?\d*|\.\d+)'))
            THEN (doc ->> '$.PM10')::DOUBLE END AS pm10,
       CASE WHEN outcome = 'ok' AND (json_type(doc, '$."PM2.5"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR regexp_full_match(doc ->> '$."PM2.5"', '[+-]?(\d+\.?\d*|\.\d+)'))
            THEN (doc ->> '$."PM2.5"')::DOUBLE END AS pm2_5
FROM timed
