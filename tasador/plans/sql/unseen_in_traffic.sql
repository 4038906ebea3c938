-- Weekly share of logged predictions with values the served vocabulary lacks.
WITH l AS (SELECT *, CASE operation_type WHEN 'Venta' THEN 'listing-price-venta'
                                         WHEN 'Alquiler' THEN 'listing-price-alquiler' END AS model_name
           FROM prediction_log),
v AS (SELECT * FROM served_vocab WHERE (model_name, CAST(version AS BIGINT)) IN
        (SELECT (model_name, max(CAST(version AS BIGINT))) FROM served_vocab GROUP BY model_name)),
f AS (SELECT l.operation_type, CAST(date_trunc('week', l.requested_at) AS DATE) AS week,
        NOT EXISTS (SELECT 1 FROM v WHERE v.model_name = l.model_name AND v.column_name = 'district' AND v.value = l.district) AS ud,
        NOT EXISTS (SELECT 1 FROM v WHERE v.model_name = l.model_name AND v.column_name = 'property_type' AND v.value = l.property_type) AS up
      FROM l)
SELECT operation_type, week, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE ud) AS BIGINT) AS unseen_district,
       CAST(count(*) FILTER (WHERE up) AS BIGINT) AS unseen_property_type, count(*) FILTER (WHERE ud OR up) / count(*) AS unseen_share
FROM f GROUP BY ALL
