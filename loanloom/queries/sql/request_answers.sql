-- uses: valid_request_fields as fields, scores, impacts
SELECT id AS request_id, round(p, 4) AS probability_of_default, risk_score, decision,
       list({'feature': feature, 'impact': round(impact, 4)} ORDER BY reason_rank) AS top_reasons,
       model_version
FROM scores JOIN impacts USING (id)
WHERE fill = 'zero' AND reason_rank <= 5
GROUP BY id, p, risk_score, decision, model_version
