-- Artist ranking: per-id totals over the enriched plays, joined to the directory again.
WITH named AS (
  SELECT artist_id, artist_name FROM artist_names
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
), totals AS (
  SELECT p.artist_id, CAST(sum(p.play_count) AS BIGINT) AS total_plays
  FROM artist_plays p JOIN named n ON p.artist_id = n.artist_id
  WHERE p.user_id IS NOT NULL AND p.play_count IS NOT NULL
  GROUP BY p.artist_id
)
SELECT n.artist_name, t.total_plays
FROM totals t JOIN named n ON t.artist_id = n.artist_id
ORDER BY t.total_plays DESC, n.artist_name
