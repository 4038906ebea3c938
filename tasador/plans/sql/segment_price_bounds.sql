-- Exact per-segment p1/p99 price bounds of the trim, with kept counts.
WITH {{stages}}
SELECT operation_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(price_usd) AS BIGINT) AS n,
       quantile_cont(price_usd, 0.01) AS p_low, quantile_cont(price_usd, 0.99) AS p_high,
       CAST((SELECT count(*) FROM trimmed t WHERE t.operation_type = c.operation_type) AS BIGINT) AS n_kept
FROM converted c WHERE operation_type IS NOT NULL GROUP BY operation_type
