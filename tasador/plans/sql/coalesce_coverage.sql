-- Usable rows with and without filling total surface from covered surface.
WITH {{stages}}
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE surface_total IS NULL AND surface_covered IS NULL) AS BIGINT) AS both_null,
  CAST(count(*) FILTER (WHERE surface_total IS NULL AND surface_covered IS NOT NULL) AS BIGINT) AS rescued,
  CAST(count(*) FILTER (WHERE surface_total IS NOT NULL AND surface_covered IS NULL) AS BIGINT) AS total_only,
  CAST(count(*) FILTER (WHERE surface_total IS NOT NULL AND surface_covered IS NOT NULL) AS BIGINT) AS both_present,
  CAST(count(*) FILTER (WHERE surface_covered > surface_total) AS BIGINT) AS covered_gt_total,
  CAST(count(*) FILTER (WHERE price IS NOT NULL AND l4 IS NOT NULL AND surface_total IS NOT NULL) AS BIGINT) AS usable_strict,
  CAST(count(*) FILTER (WHERE price IS NOT NULL AND l4 IS NOT NULL
                        AND (surface_total IS NOT NULL OR surface_covered IS NOT NULL)) AS BIGINT) AS usable_coalesced
FROM scope
