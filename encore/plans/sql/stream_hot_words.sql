-- The three most frequent tokens per sliding window (count desc, token asc).
WITH w AS (SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) - INTERVAL (o) SECOND AS window_start, unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word
           FROM socket_lines, (VALUES (0), (5)) t(o)),
c AS (SELECT window_start, word, count(*) AS n FROM w GROUP BY window_start, word)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(place AS INTEGER) AS place, word, n
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS place FROM c)
WHERE place <= 3
