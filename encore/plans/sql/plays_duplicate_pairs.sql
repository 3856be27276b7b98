-- Listener-artist pairs carried by two or more valid rows.
SELECT user_id, artist_id, count(*) AS rows, count(DISTINCT play_count) AS distinct_counts,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM artist_plays
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
GROUP BY user_id, artist_id
HAVING count(*) >= 2
