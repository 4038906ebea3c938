-- Accept or reject each distinct request by the endpoint schema.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at,
                  CASE WHEN json_valid(body) THEN body END AS body FROM prediction_requests),
p AS (SELECT request_id, received_at, coalesce(json_type(body) = 'OBJECT', false) AS is_obj, body FROM r),
f AS (SELECT request_id, received_at, is_obj,
        CASE WHEN is_obj AND json_type(body, '$.district') = 'VARCHAR' THEN body ->> '$.district' END AS district,
        CASE WHEN is_obj AND json_type(body, '$.surface') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(body ->> '$.surface' AS DOUBLE)
             WHEN is_obj AND json_type(body, '$.surface') = 'VARCHAR' THEN TRY_CAST(trim(body ->> '$.surface') AS DOUBLE) END AS surface,
        CASE WHEN is_obj AND json_type(body, '$.property_type') = 'VARCHAR' THEN body ->> '$.property_type' END AS property_type,
        CASE WHEN is_obj AND json_type(body, '$.operation_type') = 'VARCHAR' THEN body ->> '$.operation_type' END AS operation_type
      FROM p),
x AS (SELECT *, CASE WHEN NOT coalesce(is_obj, false) THEN 'malformed'
                     WHEN coalesce(length(district) < 1, true) THEN 'district'
                     WHEN coalesce(surface <= 0 OR isnan(surface), true) THEN 'surface'
                     WHEN coalesce(length(property_type) < 1, true) THEN 'property_type'
                     WHEN coalesce(operation_type NOT IN ('Venta', 'Alquiler'), true) THEN 'operation_type' END AS reason
      FROM f)
SELECT request_id, received_at, reason IS NULL AS accepted, reason FROM x
