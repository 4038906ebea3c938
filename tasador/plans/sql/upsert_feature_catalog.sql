-- Stored catalog after loading the catalog file: new names inserted, known names overwritten.
WITH src AS (
  SELECT name, description, dtype, source_columns, transformation, feature_view, owner,
         CAST(created_at AS DATE) AS created_at, CAST(version AS INTEGER) AS version
  FROM catalog_source)
SELECT * FROM catalog_stored WHERE name NOT IN (SELECT name FROM src)
UNION ALL SELECT * FROM src
