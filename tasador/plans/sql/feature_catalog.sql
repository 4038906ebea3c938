-- The stored feature catalog.
SELECT * FROM catalog_stored
