-- Lines, tokens, empty tokens and distinct tokens per 5-second window.
WITH l AS (SELECT to_timestamp((epoch_us(received_at) // 5000000) * 5) AS window_start, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM socket_lines),
lines AS (SELECT window_start, count(*) AS lines FROM l GROUP BY 1),
toks AS (SELECT window_start, count(*) AS tokens, count(*) FILTER (WHERE word = '') AS empty_tokens,
                count(DISTINCT word) AS distinct_tokens
         FROM (SELECT window_start, unnest(t) AS word FROM l) GROUP BY 1)
SELECT lines.window_start, lines, coalesce(tokens, 0) AS tokens, coalesce(empty_tokens, 0) AS empty_tokens,
       coalesce(distinct_tokens, 0) AS distinct_tokens
FROM lines LEFT JOIN toks USING (window_start)
