-- Health summary per topic partition.
WITH r AS (SELECT topic, "partition", "offset", count(*) AS copies, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS is_null,
                  min(timestamp) AS ts_min, max(timestamp) AS ts_max
           FROM topic_records GROUP BY topic, "partition", "offset")
SELECT topic, "partition", count(*) AS records, CAST(sum(copies) AS BIGINT) AS deliveries,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       CAST(sum(is_null) AS BIGINT) AS null_values, min(ts_min) AS first_ts, max(ts_max) AS last_ts
FROM r GROUP BY topic, "partition"
