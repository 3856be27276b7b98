-- Distinct listeners, rows and total plays per artist id over valid plays.
SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS play_rows,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM artist_plays
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
GROUP BY artist_id
