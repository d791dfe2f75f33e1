-- The drift report without its p-values.
-- uses: drift_samples as samples, separation
SELECT segment AS feature, n_values - n_defaults AS n_train, n_defaults AS n_live, ks_statistic AS ks
FROM separation
WHERE ks IS NOT NULL AND (SELECT count(*) FROM prediction_log) >= 30
