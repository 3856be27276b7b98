-- Each listener's ten most played known artists.
WITH pairs AS (
  SELECT user_id, artist_id, CAST(sum(play_count) AS BIGINT) AS total_plays
  FROM artist_plays p
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
    AND EXISTS (SELECT 1 FROM artist_names a
                WHERE a.artist_id = p.artist_id AND a.artist_name IS NOT NULL)
  GROUP BY user_id, artist_id
)
SELECT user_id, CAST(place AS INTEGER) AS place, artist_id, total_plays
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id) AS place
      FROM pairs)
WHERE place <= 10
