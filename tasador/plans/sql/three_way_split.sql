-- Seeded 60/20/20 split: hold out ceil(0.4 n) ranks, the first ceil(h/2) of them are test.
WITH {{stages}}
SELECT id, operation_type,
       CASE WHEN rk < ((2 * n + 4) // 5 + 1) // 2 THEN 'test'
            WHEN rk < (2 * n + 4) // 5 THEN 'validation' ELSE 'train' END AS split
FROM ranked
