-- Every training run with the version it produced.
SELECT r.run_id, r.model_name, r.started_at, r.status, r.params, v.version, r.train_r2, r.train_mape_pct, r.test_r2,
       r.test_rmse, r.test_mae, r.test_mape_pct, r.naive_mean_mape_pct, r.r2_gap
FROM model_runs r LEFT JOIN (SELECT DISTINCT ON (run_id) run_id, version FROM model_versions) v USING (run_id)
