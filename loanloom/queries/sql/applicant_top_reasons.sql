-- uses: unlabelled_fields as fields, scores, impacts
SELECT id AS sk_id_curr, reason_rank, decision, feature, feature_value, round(impact, 4) AS impact
FROM impacts JOIN scores USING (id)
WHERE fill = 'zero' AND reason_rank <= 5
