-- Each sender's newest usable time and its age.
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
SELECT station, count(*) AS n_docs, count(measured_at) AS n_timed, max(measured_at) AS latest_time,
       (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(latest_time)) / 3600e6 AS lag_hours, lag_hours > 2 AS stale
FROM timed
WHERE station IS NOT NULL
GROUP BY station
