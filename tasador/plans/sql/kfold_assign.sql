-- Five folds: hash rank modulo 5.
WITH {{stages}}
SELECT id, operation_type, CAST(rk % 5 AS INTEGER) AS fold FROM ranked
