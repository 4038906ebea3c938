-- Label, request count and mean latency per label set.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, method, coalesce(route, 'unknown') AS route, status_code, duration_s
           FROM http_requests)
SELECT method || ' ' || route || ' (' || CAST(status_code AS VARCHAR) || ')' AS label,
       CAST(count(*) AS BIGINT) AS requests, sum(duration_s) / count(*) * 1000 AS avg_latency_ms
FROM e GROUP BY method, route, status_code
