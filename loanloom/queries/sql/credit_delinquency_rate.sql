SELECT sk_id_bureau,
       count(*) AS n_months,
       avg(CASE WHEN status IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS bureau_balance_dpd_rate
FROM bureau_balance
WHERE sk_id_bureau IS NOT NULL
GROUP BY sk_id_bureau
