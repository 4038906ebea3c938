-- Sorted distinct training values per segment and column, with codes.
WITH {{stages}},
v AS (SELECT DISTINCT operation_type, 'district' AS column_name, l4 AS value FROM oot
        WHERE split = 'train' AND operation_type IN ('Venta', 'Alquiler') AND l4 IS NOT NULL
      UNION SELECT DISTINCT operation_type, 'property_type', property_type FROM oot
        WHERE split = 'train' AND operation_type IN ('Venta', 'Alquiler') AND property_type IS NOT NULL)
SELECT operation_type, column_name, value,
       CAST(row_number() OVER (PARTITION BY operation_type, column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
FROM v
