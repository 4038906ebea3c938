-- Mean coordinates per district before imputation.
WITH {{stages}}
SELECT l4 AS district, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS n_missing,
       avg(lat) AS lat_mean, avg(lon) AS lon_mean
FROM floored GROUP BY l4
