-- Every leaf of the stored documents, found by recursion.
WITH RECURSIVE nodes(collection_name, stored_at, path, node) AS (
    SELECT collection_name, stored_at, []::VARCHAR[], CASE WHEN json_valid(doc_json) THEN doc_json::JSON END
    FROM sensor_documents
    UNION ALL
    SELECT collection_name, stored_at, list_append(nodes.path, child.key), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) = 'OBJECT'
)
SELECT collection_name, array_to_string(path, '.') AS field_path, count(*) AS n_values,
       count(*) FILTER (json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_numbers,
       count(*) FILTER (json_type(node) = 'NULL') AS n_nulls, min(stored_at) AT TIME ZONE 'UTC' AS first_seen
FROM nodes
WHERE path[1] <> '_id' AND json_type(node) <> 'OBJECT'
GROUP BY ALL
