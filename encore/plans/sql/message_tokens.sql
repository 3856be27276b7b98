-- One row per token of every socket line, with its 0-based position.
SELECT received_at, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT received_at, CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS t FROM socket_lines)
