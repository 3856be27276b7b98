-- Category records whose declared level disagrees with their depth in the parent tree.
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
records AS (SELECT DISTINCT f[1] AS category_id, f[4] AS level FROM c),
looping AS (SELECT DISTINCT category_id AS ancestor_id FROM closure WHERE category_id = ancestor_id),
cyclic AS (SELECT DISTINCT category_id FROM closure WHERE ancestor_id IN (SELECT ancestor_id FROM looping)),
depth AS (SELECT category_id, max(distance) + 1 AS depth FROM closure GROUP BY category_id),
j AS (SELECT r.category_id, r.level,
             CASE WHEN r.category_id IN (SELECT category_id FROM cyclic) THEN NULL
                  ELSE CAST(coalesce(d.depth, 1) AS INTEGER) END AS depth,
             r.category_id IN (SELECT category_id FROM cyclic) AS is_cyclic,
             CASE WHEN regexp_full_match(trim(r.level), '[0-9]+') THEN TRY_CAST(trim(r.level) AS INTEGER) END AS declared
      FROM records r LEFT JOIN depth d USING (category_id)),
i AS (SELECT category_id, level, depth,
             CASE WHEN is_cyclic THEN 'cycle'
                  WHEN declared IS NULL THEN 'level_not_numeric'
                  WHEN declared <> depth THEN 'level_mismatch' END AS issue
      FROM j)
SELECT * FROM i WHERE issue IS NOT NULL
