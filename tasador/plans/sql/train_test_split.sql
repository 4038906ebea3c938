-- Seeded 80/20 split: the ceil(0.2 n) lowest hash ranks of each segment are test.
WITH {{stages}}
SELECT id, operation_type, CASE WHEN rk < (n + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM ranked
