-- Per-listener totals, breadth and favourite artist (largest per-artist sum, ties to smaller id).
WITH pairs AS (
  SELECT user_id, artist_id, CAST(sum(play_count) AS BIGINT) AS plays, count(*) AS rows
  FROM artist_plays
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
  GROUP BY user_id, artist_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS r FROM pairs
)
SELECT user_id, CAST(sum(plays) AS BIGINT) AS total_plays, CAST(sum(rows) AS BIGINT) AS play_rows,
       count(*) AS distinct_artists,
       max(CASE WHEN r = 1 THEN artist_id END) AS top_artist_id,
       CASE WHEN sum(plays) > 0
            THEN CAST(max(CASE WHEN r = 1 THEN plays END) AS DOUBLE) / CAST(sum(plays) AS DOUBLE) END
         AS top_artist_share
FROM ranked
GROUP BY user_id
