-- One row per distinct record (copies are identical), all source columns verbatim.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", timestamp, timestampType
FROM topic_records
