-- Distinct records per topic and producer key, with the key's share of its topic.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM topic_records),
k AS (SELECT topic, key, count(*) AS records FROM r GROUP BY topic, key)
SELECT topic, key, records, records / sum(records) OVER (PARTITION BY topic) AS share FROM k
