-- Records more than 10 seconds older than the latest earlier record of their partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM topic_records),
p AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM o)
SELECT topic, "partition", "offset", timestamp, epoch_us(prior) - epoch_us(timestamp) AS lag_micros
FROM p WHERE epoch_us(prior) - epoch_us(timestamp) > 10000000
