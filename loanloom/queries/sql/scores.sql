-- uses: reached_leaves
SELECT id, fill, n_filled,
       1 / (1 + exp(-sum(leaf_value ORDER BY tree_number))) AS p,
       floor(300 + (1 - p) * 550)::INT AS risk_score,
       CASE WHEN p < 0.10 THEN 'APPROVE' WHEN p < 0.25 THEN 'REVIEW' ELSE 'REJECT' END AS decision,
       (SELECT model_version FROM model_manifest) AS model_version
FROM reached_leaves
GROUP BY id, fill, n_filled
