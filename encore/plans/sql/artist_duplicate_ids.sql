-- Artist ids held by two or more valid directory rows, with their distinct names sorted.
SELECT artist_id, count(*) AS rows, list_sort(list_distinct(list(artist_name))) AS names
FROM artist_names
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id
HAVING count(*) >= 2
