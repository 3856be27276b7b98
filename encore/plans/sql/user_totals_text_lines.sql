-- Per-listener totals rendered as (user_id,total) lines.
SELECT '(' || CAST(p.user_id AS VARCHAR) || ',' || CAST(CAST(sum(p.play_count) AS BIGINT) AS VARCHAR) || ')' AS value
FROM artist_plays p
JOIN artist_names a ON p.artist_id = a.artist_id
WHERE p.user_id IS NOT NULL AND p.artist_id IS NOT NULL AND p.play_count IS NOT NULL
  AND a.artist_id IS NOT NULL AND a.artist_name IS NOT NULL
GROUP BY p.user_id
