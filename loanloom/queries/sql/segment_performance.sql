-- uses: segment_samples as samples, separation
SELECT segment[1] AS category, segment[2] AS category_level,
       count(*) AS n_applicants,
       avg(target) AS default_rate,
       avg((value < 0.10)::INT) AS approve_rate,
       avg((value >= 0.25)::INT) AS reject_rate,
       auc, ks_statistic
FROM samples JOIN separation USING (segment)
GROUP BY segment, auc, ks_statistic
