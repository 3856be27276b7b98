-- Category lines with fewer than five fields, with their field count.
SELECT value, CAST(len(f) AS INTEGER) AS field_count
FROM (SELECT value, CASE WHEN value <> '' AND rtrim(value, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ';'), ';') END AS f FROM category_feed)
WHERE len(f) < 5
