-- Error texts by descending count, ties by text.
SELECT row_number() OVER (ORDER BY COUNT(*) DESC, error ASC)::BIGINT AS rank, error, COUNT(*)::BIGINT AS count
FROM request_log WHERE error IS NOT NULL GROUP BY error
