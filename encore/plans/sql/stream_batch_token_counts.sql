-- Token occurrences per 5-second window of the socket lines.
WITH w AS (SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS window_start, unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word FROM socket_lines)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS n
FROM w GROUP BY window_start, word
