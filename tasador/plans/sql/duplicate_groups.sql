-- Members of each repost group, labelled by the group's smallest id.
WITH {{stages}},
w AS (SELECT *,
  count(*) OVER k AS group_size, min(id) OVER k AS group_id
  FROM scope
  WINDOW k AS (PARTITION BY lat, lon, l1, l2, l3, l4, l5, rooms, bedrooms, bathrooms, surface_total, surface_covered,
               price, currency, price_period, title, description, property_type, operation_type))
SELECT id, group_id, CAST(group_size AS BIGINT) AS group_size, created_on, start_date, end_date, title, price,
       surface_total, l4
FROM w WHERE group_size > 1
