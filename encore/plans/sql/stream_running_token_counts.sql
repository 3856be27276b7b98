-- Occurrences of every token over all socket lines.
SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END) AS word FROM socket_lines) GROUP BY word
