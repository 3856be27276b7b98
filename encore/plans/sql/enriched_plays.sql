-- Valid plays joined to every valid directory row of their artist.
SELECT p.user_id, p.artist_id, p.play_count, a.artist_name
FROM artist_plays p
JOIN artist_names a ON p.artist_id = a.artist_id
WHERE p.user_id IS NOT NULL AND p.artist_id IS NOT NULL AND p.play_count IS NOT NULL
  AND a.artist_id IS NOT NULL AND a.artist_name IS NOT NULL
