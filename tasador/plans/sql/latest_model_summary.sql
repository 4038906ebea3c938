-- Latest version per registered model and its run's metrics.
WITH v AS (SELECT * FROM model_versions QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY CAST(version AS BIGINT) DESC) = 1)
SELECT v.model_name, v.version AS latest_version, v.run_id, v.created_at, r.train_r2, r.train_mape_pct, r.test_r2,
       r.test_rmse, r.test_mae, r.test_mape_pct, r.naive_mean_mape_pct, r.r2_gap
FROM v LEFT JOIN model_runs r USING (run_id)
