-- Spooled events whose bytes are not well-formed UTF-8.
SELECT spooled_at, file_path, body FROM spool_events WHERE try(decode(body)) IS NULL
