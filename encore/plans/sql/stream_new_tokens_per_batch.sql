-- Per 5-second window with rows, the tokens whose earliest occurrence falls in it.
WITH t AS (SELECT received_at, unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word FROM socket_lines),
first AS (SELECT word, min(received_at) AS first_seen FROM t GROUP BY word),
news AS (SELECT to_timestamp((epoch_us(first_seen) // 5000000) * 5) AS window_start, count(*) AS new_tokens
         FROM first GROUP BY 1),
windows AS (SELECT DISTINCT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS window_start FROM socket_lines)
SELECT window_start, coalesce(new_tokens, 0) AS new_tokens FROM windows LEFT JOIN news USING (window_start)
