-- Goods category keys that equal no category record id, with the goods rows using them.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12),
c AS (SELECT value, f FROM (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM category_feed) WHERE len(f) >= 5)
SELECT g.f[11] AS category_key, count(*) AS goods_rows
FROM g
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.f[1] = g.f[11])
GROUP BY g.f[11]
