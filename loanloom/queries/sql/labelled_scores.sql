-- uses: labelled_fields as fields, scores
SELECT id, target, amt_credit, p, risk_score, decision
FROM scores JOIN application_train ON id = sk_id_curr
WHERE fill = 'zero'
