-- uses: score_samples as samples, separation
SELECT n_values AS n_applicants, n_defaults, auc, ks_statistic FROM separation
