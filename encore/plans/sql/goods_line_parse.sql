-- Goods lines with at least twelve fields, as the first twelve fields.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12)
SELECT f[1] AS goods_id, f[2] AS name, f[3] AS grade_id, f[4] AS price, f[5] AS shop_price,
       f[6] AS market_price, f[7] AS remark, f[8] AS sales, f[9] AS stock, f[10] AS shop_id,
       f[11] AS grade_two_id, f[12] AS chief_id
FROM g
