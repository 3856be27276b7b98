-- Per category with goods: goods rows and statistics of well-formed prices.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12),
c AS (SELECT value, f FROM (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM category_feed) WHERE len(f) >= 5),
p AS (SELECT g.f[11] AS category_id,
             regexp_full_match(g.f[4], '[0-9]+\.[0-9]{2}') AS ok,
             CASE WHEN regexp_full_match(g.f[4], '[0-9]+\.[0-9]{2}') THEN CAST(g.f[4] AS DECIMAL(18,2)) END AS price
      FROM g WHERE g.f[11] IN (SELECT f[1] FROM c))
SELECT category_id, count(*) AS goods_rows, count(*) FILTER (WHERE ok) AS priced_rows,
       min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price
FROM p
GROUP BY category_id
