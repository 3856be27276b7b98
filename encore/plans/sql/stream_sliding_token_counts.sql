-- Token occurrences per 10-second window sliding every 5 seconds.
WITH w AS (SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) - INTERVAL (o) SECOND AS window_start, unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word
           FROM socket_lines, (VALUES (0), (5)) t(o))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS n
FROM w GROUP BY window_start, word
