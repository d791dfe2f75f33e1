-- The monthly drift report without its p-values.
-- uses: monthly_drift_samples as samples, separation
SELECT segment.log_month, segment.feature, n_values - n_defaults AS n_train, n_defaults AS n_live, ks_statistic AS ks
FROM separation
WHERE ks IS NOT NULL
