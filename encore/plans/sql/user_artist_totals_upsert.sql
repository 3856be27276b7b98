-- The keyed table after every listening row has been merged: totals and rows per (user, artist).
SELECT user_id, artist_id, CAST(sum(play_count) AS BIGINT) AS total_plays, count(*) AS play_rows
FROM artist_plays
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
GROUP BY user_id, artist_id
