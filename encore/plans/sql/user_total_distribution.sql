-- Listeners per number of decimal digits of their total plays (0 for totals of zero or less).
WITH totals AS (
  SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total_plays
  FROM artist_plays
  WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
  GROUP BY user_id
)
SELECT CAST(CASE WHEN total_plays > 0 THEN length(CAST(total_plays AS VARCHAR)) ELSE 0 END AS INTEGER) AS digits,
       count(*) AS users, CAST(sum(total_plays) AS BIGINT) AS total_plays
FROM totals
GROUP BY 1
