-- uses: credit_delinquency_rate
SELECT sk_id_bureau, sk_id_curr,
       CASE WHEN credit_active = 'Active' THEN 1 ELSE 0 END AS is_active,
       bureau_balance_dpd_rate
FROM bureau LEFT JOIN credit_delinquency_rate USING (sk_id_bureau)
