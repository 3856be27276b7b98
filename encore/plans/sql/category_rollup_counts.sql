-- Goods keyed to each category, and to it or any of its descendants.
WITH RECURSIVE c AS (SELECT value, f FROM (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM category_feed) WHERE len(f) >= 5),
ids AS (SELECT DISTINCT f[1] AS id FROM c),
links AS (SELECT DISTINCT f[1] AS child, f[3] AS parent FROM c WHERE f[3] IN (SELECT id FROM ids)),
walk(category_id, ancestor_id, distance) AS (
  SELECT child, parent, 1 FROM links
  UNION
  SELECT w.category_id, l.parent, w.distance + 1
  FROM walk w JOIN links l ON w.ancestor_id = l.child
  WHERE w.distance < (SELECT count(*) FROM ids)
),
closure AS (SELECT category_id, ancestor_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2),
g AS (SELECT f FROM (SELECT CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM goods_feed) WHERE len(f) >= 12),
direct AS (SELECT f[11] AS member_id, count(*) AS goods FROM g GROUP BY 1),
members AS (SELECT ancestor_id AS category_id, category_id AS member_id FROM closure
            UNION SELECT id, id FROM ids)
SELECT i.id AS category_id,
       CAST(coalesce((SELECT goods FROM direct d WHERE d.member_id = i.id), 0) AS BIGINT) AS direct_goods,
       CAST(coalesce((SELECT sum(d.goods) FROM members m JOIN direct d ON d.member_id = m.member_id
                      WHERE m.category_id = i.id), 0) AS BIGINT) AS total_goods
FROM ids i
