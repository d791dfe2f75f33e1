SELECT sk_id_curr,
       count(sk_id_prev) AS cc_count,
       avg(amt_balance) FILTER (NOT isnan(amt_balance)) AS cc_balance_mean,
       avg(used) FILTER (NOT isnan(used)) AS cc_utilization_mean,
       avg(sk_dpd) FILTER (NOT isnan(sk_dpd)) AS cc_dpd_mean
FROM (SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS used FROM credit_card_balance)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
