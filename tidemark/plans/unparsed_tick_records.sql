-- Records that cannot become usable ticks, with the first failed check.
WITH r AS (
    SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS text FROM tick_records
), m AS (
    SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS msg FROM r
), c AS (
    SELECT *,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN msg IS NULL THEN 'malformed'
                WHEN json_type(msg, '$.event_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_event_id'
                WHEN json_type(msg, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
                WHEN json_type(msg, '$.event_time') IS DISTINCT FROM 'VARCHAR'
                     OR NOT regexp_matches(json_extract_string(msg, '$.event_time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$') THEN 'bad_event_time'
           END AS reason
    FROM m
)
SELECT "partition", "offset", "timestamp", reason, CASE WHEN reason = 'empty' THEN NULL ELSE text END AS value
FROM c WHERE reason IS NOT NULL
