WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS document FROM listing_lines
), payloads AS (
    SELECT *, document -> 'payload' AS payload, document ->> '$.payload.execution_time' AS time_text
    FROM documents
)
SELECT line_id, file_path, line, payload,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload' END AS fault,
       TRY_CAST(regexp_extract(document -> 'record_id', '^-?[0-9]+$') AS BIGINT) AS record_id,
       {{payload_columns}},
       payload ->> 'city' AS city,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(time_text AS TIMESTAMP) END AS execution_time,
       date_trunc('week', execution_time)::DATE AS week_start
FROM payloads
