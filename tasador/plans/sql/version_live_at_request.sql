-- The registry version newest at each logged request.
WITH l AS (SELECT *, CASE operation_type WHEN 'Venta' THEN 'listing-price-venta'
                                         WHEN 'Alquiler' THEN 'listing-price-alquiler' END AS model_name
           FROM prediction_log),
m AS (SELECT l.id, v.version, v.created_at,
             row_number() OVER (PARTITION BY l.id ORDER BY v.created_at DESC, CAST(v.version AS BIGINT) DESC) AS rk
      FROM l JOIN model_versions v ON v.model_name = l.model_name AND v.created_at <= l.requested_at)
SELECT l.id, l.requested_at, l.model_name, l.model_version AS logged_version, m.version AS live_version,
       m.created_at AS live_since,
       CASE WHEN m.version IS NOT NULL THEN CAST(l.model_version AS BIGINT) = CAST(m.version AS BIGINT) END AS matches
FROM l LEFT JOIN (SELECT * FROM m WHERE rk = 1) m USING (id)
