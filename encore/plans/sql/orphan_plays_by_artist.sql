-- Valid plays whose artist id has no valid directory row, per artist id.
SELECT artist_id, count(*) AS play_rows, count(DISTINCT user_id) AS listeners,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM artist_plays p
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artist_names a
                  WHERE a.artist_id = p.artist_id AND a.artist_name IS NOT NULL)
GROUP BY artist_id
