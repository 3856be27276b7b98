-- Accepted goods records with a price field that is not digits, a dot and two digits.
WITH g AS (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed WHERE len(CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END) >= 12)
SELECT f[1] AS goods_id, f[4] AS price, f[5] AS shop_price, f[6] AS market_price
FROM g
WHERE NOT (regexp_full_match(f[4], '[0-9]+\.[0-9]{2}') AND regexp_full_match(f[5], '[0-9]+\.[0-9]{2}')
           AND regexp_full_match(f[6], '[0-9]+\.[0-9]{2}'))
