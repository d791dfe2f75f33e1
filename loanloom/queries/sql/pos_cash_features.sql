SELECT sk_id_curr,
       count(sk_id_prev) AS pos_cash_count,
       avg(sk_dpd) FILTER (NOT isnan(sk_dpd)) AS pos_cash_dpd_mean,
       avg(sk_dpd_def) FILTER (NOT isnan(sk_dpd_def)) AS pos_cash_dpd_def_mean
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
