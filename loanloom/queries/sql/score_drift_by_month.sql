-- uses: monthly_score_samples as samples, separation
SELECT segment AS log_month,
       count(*) AS n_requests,
       avg(value) AS mean_probability,
       avg((value < 0.10)::INT) AS approve_rate,
       avg((value >= 0.25)::INT) AS reject_rate,
       any_value(CASE WHEN least(n_defaults, n_values - n_defaults) >= 30 THEN ks_statistic END) AS ks_to_previous
FROM samples JOIN separation USING (segment)
WHERE target = 1
GROUP BY segment
