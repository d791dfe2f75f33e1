-- The drift report on credit history without its p-values.
-- uses: served_history_samples as samples, separation
SELECT segment AS feature, n_values - n_defaults AS n_train, n_defaults AS n_live, ks_statistic AS ks,
       avg((value IS NULL)::INT) FILTER (target = 0) AS train_missing_share,
       avg((value IS NULL)::INT) FILTER (target = 1) AS live_missing_share
FROM samples JOIN separation USING (segment)
WHERE ks_statistic IS NOT NULL
GROUP BY ALL
HAVING sum(target) >= 30
