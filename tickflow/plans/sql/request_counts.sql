-- Requests, 4xx and 5xx per endpoint and method.
SELECT endpoint, method, COUNT(*)::BIGINT AS requests,
       COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       COUNT(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors
FROM request_log GROUP BY endpoint, method
