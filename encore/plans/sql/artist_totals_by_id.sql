-- Total plays per artist id over plays joined to the artist directory.
SELECT p.artist_id, CAST(sum(p.play_count) AS BIGINT) AS total_plays
FROM artist_plays p
JOIN artist_names a ON p.artist_id = a.artist_id
WHERE p.user_id IS NOT NULL AND p.artist_id IS NOT NULL AND p.play_count IS NOT NULL
  AND a.artist_id IS NOT NULL AND a.artist_name IS NOT NULL
GROUP BY p.artist_id
