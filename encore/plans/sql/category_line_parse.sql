-- Category lines with at least five fields, as the first five fields.
WITH c AS (SELECT value, f FROM (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM category_feed) WHERE len(f) >= 5)
SELECT f[1] AS category_id, f[2] AS name, f[3] AS parent_id, f[4] AS level, f[5] AS chief_id
FROM c
