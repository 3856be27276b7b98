WITH cut AS (
    SELECT CASE WHEN value != '' AND rtrim(value, ';') = '' THEN [] ELSE string_split(rtrim(value, ';'), ';') END AS f
    FROM goods_feed
),
record AS (SELECT DISTINCT f[1:12] AS f FROM cut WHERE len(f) >= 12),
single AS (SELECT any_value(f) AS f FROM record GROUP BY f[1] HAVING count(*) = 1),
category AS (
    SELECT DISTINCT string_split(value, ';')[1] AS id FROM category_feed
    WHERE len(string_split(rtrim(value, ';'), ';')) >= 5
)
SELECT f[1], f[2], f[3],
       CASE WHEN regexp_full_match(f[4], '[0-9]+\.[0-9]{2}') THEN TRY_CAST(f[4] AS DECIMAL(18, 2)) END,
       CASE WHEN regexp_full_match(f[5], '[0-9]+\.[0-9]{2}') THEN TRY_CAST(f[5] AS DECIMAL(18, 2)) END,
       CASE WHEN regexp_full_match(f[6], '[0-9]+\.[0-9]{2}') THEN TRY_CAST(f[6] AS DECIMAL(18, 2)) END,
       f[7],
       CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END,
       f[10], f[11], f[12],
       f[11] IN (SELECT id FROM category)
FROM single
