-- Cumulative request-duration histogram per label set over distinct events.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, method, coalesce(route, 'unknown') AS route, status_code, duration_s
           FROM http_requests),
b AS (SELECT * FROM (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1),
        ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0), ('2.5', 2.5), ('5', 5.0), ('10', 10.0), ('+Inf', 'inf'::DOUBLE))
      AS t(le, bound)),
g AS (SELECT method, route, status_code, sum(duration_s) AS duration_sum, count(*) AS duration_count
      FROM e GROUP BY ALL)
SELECT g.method, g.route, g.status_code, b.le,
       CAST((SELECT count(*) FROM e WHERE e.method = g.method AND e.route = g.route AND e.status_code = g.status_code
             AND e.duration_s <= b.bound) AS BIGINT) AS bucket_count,
       g.duration_sum, CAST(g.duration_count AS BIGINT) AS duration_count
FROM g JOIN b ON true
