-- The ten best-selling goods of each category and of all categories below it.
WITH RECURSIVE category AS (
    SELECT f FROM (SELECT string_split(rtrim(value, ';'), ';') AS f FROM category_feed WHERE rtrim(value, ';') <> '')
    WHERE len(f) >= 5
),
link AS (SELECT DISTINCT f[1] AS child, f[3] AS parent FROM category WHERE f[3] IN (SELECT f[1] FROM category)),
reach(member_id, category_id) AS (
    SELECT f[1], f[1] FROM category
    UNION
    SELECT r.member_id, l.parent FROM reach r JOIN link l ON l.child = r.category_id
),
record AS (
    SELECT DISTINCT f[1:12] AS f
    FROM (SELECT string_split(rtrim(value, ';'), ';') AS f FROM goods_feed WHERE rtrim(value, ';') <> '')
    WHERE len(f) >= 12
),
goods AS (
    SELECT f[1] AS goods_id, any_value(f[2]) AS name, any_value(f[11]) AS member_id,
           any_value(CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END) AS sales
    FROM record GROUP BY f[1] HAVING count(*) = 1
)
SELECT category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY sales DESC, goods_id) AS INTEGER) AS place,
       goods_id, name, sales
FROM reach JOIN goods USING (member_id)
WHERE sales > 0
QUALIFY place <= 10
