-- The newest 20 prediction-log rows.
SELECT * FROM prediction_log ORDER BY requested_at DESC, id DESC LIMIT 20
