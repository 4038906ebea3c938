raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
    CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
    CASE WHEN isnan(rooms) THEN NULL ELSE rooms END AS rooms,
    CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END AS bedrooms,
    CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms,
    CASE WHEN isnan(surface_total) THEN NULL ELSE surface_total END AS surface_total,
    CASE WHEN isnan(surface_covered) THEN NULL ELSE surface_covered END AS surface_covered,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price)
  FROM listings_raw
),
scope AS (SELECT * FROM raw WHERE l2 = 'Sillar'),
dedup AS (
  SELECT * FROM scope
  QUALIFY row_number() OVER (
    PARTITION BY lat, lon, l1, l2, l3, l4, l5, rooms, bedrooms, bathrooms, surface_total, surface_covered,
                 price, currency, price_period, title, description, property_type, operation_type
    ORDER BY created_on ASC NULLS LAST, id ASC) = 1
),
complete AS (
  SELECT * FROM (SELECT *, coalesce(surface_total, surface_covered) AS surface FROM dedup)
  WHERE price IS NOT NULL AND surface IS NOT NULL AND l4 IS NOT NULL
),
converted AS (
  SELECT *, price * CASE currency WHEN 'USD' THEN 1.0 WHEN 'PEN' THEN 1.0 / 3.5 END AS price_usd
  FROM complete WHERE currency IS NOT NULL
),
bounds AS (
  SELECT operation_type, quantile_cont(price_usd, 0.01) AS lo, quantile_cont(price_usd, 0.99) AS hi
  FROM converted WHERE price_usd IS NOT NULL GROUP BY operation_type
),
trimmed AS (
  SELECT c.* FROM converted c JOIN bounds b USING (operation_type)
  WHERE c.price_usd BETWEEN b.lo AND b.hi
),
floored AS (SELECT * FROM trimmed WHERE surface >= 10),
centroids AS (SELECT l4, avg(lat) AS mlat, avg(lon) AS mlon FROM floored GROUP BY l4),
clean AS (
  SELECT f.* REPLACE (coalesce(f.lat, c.mlat) AS lat, coalesce(f.lon, c.mlon) AS lon)
  FROM floored f LEFT JOIN centroids c USING (l4)
),
features AS (
  SELECT id, CAST(created_on AS TIMESTAMP) AS created_on, l4 AS district, surface, property_type, operation_type,
         (s - x + 10 * g) / (n - 1 + 10) AS district_avg_price_per_m2, price_usd
  FROM (
    SELECT *, price_usd / surface AS x,
           sum(price_usd / surface) OVER (PARTITION BY operation_type, l4) AS s,
           count(price_usd / surface) OVER (PARTITION BY operation_type, l4) AS n,
           avg(price_usd / surface) OVER (PARTITION BY operation_type) AS g
    FROM clean)
),
oot AS (
  SELECT *, price_usd / surface AS x, date_trunc('month', created_on) AS month,
         CASE WHEN created_on IS NULL THEN 'neither'
              WHEN date_trunc('month', created_on) < DATE '2020-02-01' THEN 'train'
              WHEN date_trunc('month', created_on) = DATE '2020-02-01' THEN 'test'
              ELSE 'neither' END AS split
  FROM clean
),
lookup AS (
  SELECT t.operation_type, t.l4 AS district, count(t.x) AS n, g.g AS segment_mean,
         (sum(t.x) + 10 * g.g) / (count(t.x) + 10) AS encoded
  FROM oot t JOIN (SELECT operation_type, avg(x) AS g, count(*) AS rows FROM oot WHERE split = 'train' GROUP BY 1) g
    USING (operation_type)
  WHERE t.split = 'train' GROUP BY t.operation_type, t.l4, g.g
  UNION ALL
  SELECT operation_type, NULL, count(*), avg(x), avg(x) FROM oot WHERE split = 'train' GROUP BY 1
),
applied AS (
  SELECT t.id, t.operation_type, t.l4 AS district, coalesce(f.encoded, fb.encoded) AS encoded,
         f.encoded IS NULL AS unseen, t.price_usd, t.surface
  FROM oot t
  LEFT JOIN lookup f ON f.operation_type = t.operation_type AND f.district = t.l4
  LEFT JOIN (SELECT operation_type, encoded FROM lookup WHERE district IS NULL) fb ON fb.operation_type = t.operation_type
  WHERE t.split = 'test'
),
fold_safe AS (
  SELECT id, 'train' AS split, operation_type, l4 AS district, (s - x + 10 * g) / (n - 1 + 10) AS encoded,
         price_usd, surface
  FROM (
    SELECT *, sum(x) OVER (PARTITION BY operation_type, l4) AS s, count(x) OVER (PARTITION BY operation_type, l4) AS n,
           avg(x) OVER (PARTITION BY operation_type) AS g
    FROM oot WHERE split = 'train')
  UNION ALL
  SELECT id, 'test', operation_type, district, encoded, price_usd, surface FROM applied
),
training AS (
  SELECT e.id, e.price_usd, f.district, f.surface, f.property_type, f.operation_type, f.district_avg_price_per_m2
  FROM (SELECT id, created_on AS event_timestamp, price_usd FROM features) e
  ASOF LEFT JOIN (SELECT * FROM features WHERE created_on IS NOT NULL) f
    ON e.id = f.id AND e.event_timestamp >= f.created_on
),
ranked AS (
  SELECT id, operation_type,
         row_number() OVER (PARTITION BY operation_type
                            ORDER BY ('0x' || substr(md5('42:' || id), 1, 15))::UBIGINT, id) - 1 AS rk,
         count(*) OVER (PARTITION BY operation_type) AS n
  FROM training WHERE operation_type IN ('Venta', 'Alquiler')
)
