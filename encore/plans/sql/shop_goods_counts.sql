-- Goods records, distinct goods ids and distinct category keys per shop.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12)
SELECT f[10] AS shop_id, count(*) AS goods_rows, count(DISTINCT f[1]) AS distinct_goods,
       count(DISTINCT f[11]) AS categories
FROM g
GROUP BY f[10]
