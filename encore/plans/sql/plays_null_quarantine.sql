-- Listening rows lacking a user, artist or count, with the null columns named in order.
SELECT user_id, artist_id, play_count,
       concat_ws(',', CASE WHEN user_id IS NULL THEN 'user_id' END,
                      CASE WHEN artist_id IS NULL THEN 'artist_id' END,
                      CASE WHEN play_count IS NULL THEN 'play_count' END) AS missing
FROM artist_plays
WHERE user_id IS NULL OR artist_id IS NULL OR play_count IS NULL
