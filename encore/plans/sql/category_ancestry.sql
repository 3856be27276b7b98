-- Ancestors of every category through parent links, with the fewest links to each.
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
closure AS (SELECT category_id, ancestor_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2)
SELECT * FROM closure
