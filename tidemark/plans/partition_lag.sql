-- Latest minus processed offset per batch and topic partition.
WITH b AS (
    SELECT query_name, query_id, run_id, batch_id, "timestamp",
           sources[1].latest_offset AS latest, sources[1].end_offset AS processed
    FROM {{progress_batches}} AS p
), t AS (
    SELECT b.*, unnest(json_keys(latest)) AS topic FROM b WHERE latest IS NOT NULL
), p AS (
    SELECT t.*, unnest(json_keys(json_extract(latest, '$."' || topic || '"'))) AS part FROM t
)
SELECT query_name, query_id, run_id, batch_id, "timestamp", topic,
       CAST(part AS INTEGER) AS "partition",
       CAST(json_extract(latest, '$."' || topic || '"."' || part || '"') AS BIGINT)
         - CAST(json_extract(processed, '$."' || topic || '"."' || part || '"') AS BIGINT) AS lag
FROM p
