WITH line AS (SELECT DISTINCT * FROM relayed_lines),
stamped AS (
    SELECT *, max(received_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 10 SECOND AS watermark
    FROM line
),
placed AS (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') - k * INTERVAL 5 SECOND AS window_start,
           line, watermark
    FROM stamped, range(2) r(k)
),
token AS (
    SELECT window_start,
           unnest(CASE WHEN line != '' AND rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END) AS word
    FROM placed
    WHERE watermark IS NULL OR window_start + INTERVAL 10 SECOND > watermark
),
counted AS (SELECT window_start, word, count(*) AS n FROM token GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)::INT AS place FROM counted
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, place, word, n FROM ranked WHERE place <= 3
