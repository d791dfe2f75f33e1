-- uses: observed_numbers as samples, separation
SELECT segment AS feature, n_values, n_defaults, auc, ks_statistic FROM separation
