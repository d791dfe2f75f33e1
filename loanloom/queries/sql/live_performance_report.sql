-- uses: outcome_samples as samples, separation
SELECT segment AS log_month,
       count(*) AS n_requests,
       count(target) AS n_labelled,
       any_value(n_defaults) AS n_defaults,
       avg(target) AS default_rate,
       avg(value) AS mean_probability,
       avg(target) FILTER (value < 0.10) AS approved_default_rate,
       any_value(auc) AS auc,
       any_value(ks_statistic) AS ks_statistic
FROM samples JOIN separation USING (segment)
GROUP BY segment
