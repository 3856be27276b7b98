-- Goods ids on two or more accepted records, with the distinct line texts among them.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12)
SELECT f[1] AS goods_id, count(*) AS records, count(DISTINCT value) AS distinct_lines
FROM g
GROUP BY f[1]
HAVING count(*) >= 2
