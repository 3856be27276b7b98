-- Directory rows lacking an id or a name, with the null columns named in order.
SELECT artist_id, artist_name,
       concat_ws(',', CASE WHEN artist_id IS NULL THEN 'artist_id' END,
                      CASE WHEN artist_name IS NULL THEN 'artist_name' END) AS missing
FROM artist_names
WHERE artist_id IS NULL OR artist_name IS NULL
