-- One 0/1 indicator per district and property type of the modelled rows.
WITH {{stages}},
rows AS (SELECT * FROM training WHERE operation_type IN ('Venta', 'Alquiler')),
dom AS (SELECT list_sort(list(DISTINCT district) FILTER (WHERE district IS NOT NULL)) AS d,
               list_sort(list(DISTINCT property_type) FILTER (WHERE property_type IS NOT NULL)) AS p FROM rows)
SELECT id,
       [CASE WHEN x = district THEN 1 ELSE 0 END FOR x IN d] AS district_onehot,
       [CASE WHEN x = property_type THEN 1 ELSE 0 END FOR x IN p] AS property_type_onehot
FROM rows, dom
