-- Null count and share of the model columns in scope.
WITH {{stages}},
u AS (
  UNPIVOT (SELECT count(*) AS n_rows,
      count(*) FILTER (WHERE price IS NULL) AS price, count(*) FILTER (WHERE currency IS NULL) AS currency,
      count(*) FILTER (WHERE surface_total IS NULL) AS surface_total,
      count(*) FILTER (WHERE surface_covered IS NULL) AS surface_covered, count(*) FILTER (WHERE l4 IS NULL) AS l4,
      count(*) FILTER (WHERE lat IS NULL) AS lat, count(*) FILTER (WHERE lon IS NULL) AS lon,
      count(*) FILTER (WHERE property_type IS NULL) AS property_type,
      count(*) FILTER (WHERE operation_type IS NULL) AS operation_type FROM scope)
  ON price, currency, surface_total, surface_covered, l4, lat, lon, property_type, operation_type
  INTO NAME column_name VALUE n_null)
SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       round_even(100.0 * n_null / n_rows, 1) AS pct FROM u
