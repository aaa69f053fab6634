-- Summed positive lag per consumer and topic over partitions with known offsets.
WITH k AS (SELECT * FROM consumer_offsets WHERE end_offset IS NOT NULL AND position IS NOT NULL),
p AS (SELECT consumer, topic, partition, MAX(ts) AS ts, arg_max(end_offset, ts) AS e, arg_max(position, ts) AS pos FROM k GROUP BY consumer, topic, partition)
SELECT consumer, topic, COUNT(*)::BIGINT AS partitions, SUM(GREATEST(e - pos, 0))::BIGINT AS lag, MAX(ts) AS as_of
FROM p GROUP BY consumer, topic
