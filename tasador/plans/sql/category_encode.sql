-- Logged requests as the served model's input vector.
WITH l AS (SELECT *, CASE operation_type WHEN 'Venta' THEN 'listing-price-venta'
                                         WHEN 'Alquiler' THEN 'listing-price-alquiler' END AS model_name
           FROM prediction_log),
v AS (SELECT * FROM served_vocab WHERE (model_name, CAST(version AS BIGINT)) IN
        (SELECT (model_name, max(CAST(version AS BIGINT))) FROM served_vocab GROUP BY model_name)),
c AS (SELECT l.id, l.surface,
        (SELECT code FROM v WHERE v.model_name = l.model_name AND v.column_name = 'district' AND v.value = l.district) AS district_code,
        (SELECT code FROM v WHERE v.model_name = l.model_name AND v.column_name = 'property_type' AND v.value = l.property_type) AS property_type_code
      FROM l)
SELECT id, district_code, property_type_code,
       [coalesce(CAST(district_code AS FLOAT), 'nan'::FLOAT), CAST(surface AS FLOAT),
        coalesce(CAST(property_type_code AS FLOAT), 'nan'::FLOAT)] AS features
FROM c
