-- The like-for-like drift report without its p-values.
-- uses: observed_drift_samples as samples, separation
SELECT segment AS feature, n_values - n_defaults AS n_train, n_defaults AS n_live, ks_statistic AS ks,
       1 - n_train / (SELECT count(*) FROM application_train) AS train_missing_share,
       1 - n_live / (SELECT count(*) FROM prediction_log) AS live_missing_share
FROM separation
WHERE ks IS NOT NULL AND (SELECT count(*) FROM prediction_log) >= 30
