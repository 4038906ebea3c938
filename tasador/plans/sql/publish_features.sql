-- Published feature rows: unique ids with every column present.
WITH {{stages}}
SELECT * FROM features
WHERE id IN (SELECT id FROM features GROUP BY id HAVING count(*) = 1)
  AND id IS NOT NULL AND created_on IS NOT NULL AND district IS NOT NULL AND surface IS NOT NULL
  AND property_type IS NOT NULL AND operation_type IS NOT NULL AND district_avg_price_per_m2 IS NOT NULL
  AND price_usd IS NOT NULL
