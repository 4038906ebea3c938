-- Global against per-segment p1 and p99 of USD price at the trim's input.
WITH {{stages}}
SELECT operation_type, false AS is_global, CAST(count(price_usd) AS BIGINT) AS n,
       quantile_cont(price_usd, 0.01) AS p01, quantile_cont(price_usd, 0.99) AS p99
FROM converted GROUP BY operation_type
UNION ALL
SELECT NULL, true, CAST(count(price_usd) AS BIGINT), quantile_cont(price_usd, 0.01), quantile_cont(price_usd, 0.99)
FROM converted
