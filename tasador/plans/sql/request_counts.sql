-- Requests per method, route and status over distinct events.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, method, coalesce(route, 'unknown') AS route, status_code
           FROM http_requests),
c AS (SELECT method, route, status_code, count(*) AS requests FROM e GROUP BY ALL)
SELECT method, route, status_code, CAST(requests AS BIGINT) AS requests, status_code >= 500 AS is_error,
       requests / sum(requests) OVER (PARTITION BY method, route) AS share_of_route
FROM c
