-- Category membership rendered as (category,[(category,goods), ...]) lines.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12),
c AS (SELECT value, f FROM (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM category_feed) WHERE len(f) >= 5),
m AS (SELECT c.f[1] AS cid, list_sort(list(g.f[1])) AS ids FROM g JOIN c ON g.f[11] = c.f[1] GROUP BY c.f[1])
SELECT '(' || cid || ',[' || array_to_string(list_transform(ids, lambda x: '(' || cid || ',' || x || ')'), ', ') || '])' AS value
FROM m
