-- Listings under the surface floor, highest price per m2 first, top eight.
WITH {{stages}}
SELECT id, operation_type, property_type, l4, surface, price_usd, price_usd / surface AS price_per_m2
FROM trimmed WHERE surface < 10 ORDER BY price_per_m2 DESC, id ASC LIMIT 8
