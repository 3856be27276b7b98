WITH token AS (
    SELECT date_trunc('minute', received_at) AS minute,
           unnest(CASE WHEN line != '' AND rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END) AS word
    FROM socket_lines
),
counted AS (SELECT minute, word, count(*) AS n FROM token GROUP BY ALL),
total AS (SELECT minute, sum(n) AS n FROM counted GROUP BY ALL),
level AS (
    SELECT c.minute, c.word, c.n,
           coalesce((SELECT sum(e.n) FROM counted e
                     WHERE e.word = c.word AND e.minute < c.minute AND e.minute >= c.minute - INTERVAL 10 MINUTE), 0) AS word_before,
           (SELECT t.n FROM total t WHERE t.minute = c.minute) AS all_now,
           (SELECT sum(t.n) FROM total t
            WHERE t.minute < c.minute AND t.minute >= c.minute - INTERVAL 10 MINUTE) AS all_before
    FROM counted c
),
risen AS (
    SELECT minute, word, n, coalesce(word_before::DOUBLE * all_now::DOUBLE / all_before::DOUBLE, 0) AS expected FROM level
),
placed AS (
    SELECT *, n / (1 + expected) AS rise,
           row_number() OVER (PARTITION BY minute ORDER BY n / (1 + expected) DESC, n DESC, word)::INT AS place
    FROM risen
)
SELECT minute, place, word, n, expected, rise FROM placed WHERE place <= 10
