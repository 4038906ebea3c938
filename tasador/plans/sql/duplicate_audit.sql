-- Exact repeats and repost duplicates in scope.
WITH {{stages}},
g AS (SELECT count(*) AS c, any_value(title) AS title FROM scope
      GROUP BY lat, lon, l1, l2, l3, l4, l5, rooms, bedrooms, bathrooms, surface_total, surface_covered,
               price, currency, price_period, title, description, property_type, operation_type)
SELECT CAST((SELECT count(*) FROM scope) AS BIGINT) AS n_rows,
       CAST((SELECT count(DISTINCT id) FROM scope) AS BIGINT) AS distinct_ids,
       CAST((SELECT count(*) FROM scope) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scope)) AS BIGINT) AS exact_dup_excess,
       CAST((SELECT count(*) FROM scope) - (SELECT count(*) FROM g) AS BIGINT) AS content_dup_excess,
       CAST((SELECT coalesce(sum(c), 0) FROM g WHERE c > 1) AS BIGINT) AS rows_in_content_dups,
       CAST((SELECT coalesce(sum(c), 0) FROM g WHERE c > 1 AND title IS NULL) AS BIGINT) AS null_titles_in_dups
