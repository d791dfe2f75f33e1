-- uses: unlabelled_fields as fields, scores
SELECT id AS sk_id_curr, n_filled, p AS probability_of_default, risk_score, decision
FROM scores
WHERE fill = 'median'
