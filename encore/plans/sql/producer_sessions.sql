WITH record AS (
    SELECT DISTINCT ON (topic, "partition", "offset") key, topic, "timestamp" AS stamp
    FROM topic_records WHERE key IS NOT NULL
),
gap AS (
    SELECT *, stamp - lag(stamp) OVER (PARTITION BY key ORDER BY stamp) > INTERVAL 60 SECOND AS starts FROM record
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY key ORDER BY stamp) AS session FROM gap
)
SELECT key, min(stamp) AS session_start, max(stamp) AS session_end, count(*) AS records, count(DISTINCT topic) AS topics
FROM numbered GROUP BY key, session
