-- Events, bytes, time span and undecodable events per spooled file.
SELECT file_path, count(*) AS events, CAST(sum(octet_length(body)) AS BIGINT) AS bytes,
       min(spooled_at) AS first_spooled_at, max(spooled_at) AS last_spooled_at,
       count(*) FILTER (WHERE try(decode(body)) IS NULL) AS undecodable
FROM spool_events GROUP BY file_path
