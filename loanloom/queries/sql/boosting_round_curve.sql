-- uses: tree_count_samples as samples, separation
SELECT segment AS n_trees, auc, ks_statistic,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, segment) = 1 AS is_best
FROM separation
