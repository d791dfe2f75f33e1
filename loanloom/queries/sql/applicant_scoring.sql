-- uses: unlabelled_fields as fields, scores
SELECT id AS sk_id_curr, p AS probability_of_default, risk_score, decision, model_version
FROM scores
WHERE fill = 'zero'
