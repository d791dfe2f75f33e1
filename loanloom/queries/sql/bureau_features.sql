-- uses: credit_delinquency_rate
SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_count,
       count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
       avg(days_credit) FILTER (NOT isnan(days_credit)) AS bureau_days_credit_mean,
       avg(amt_credit_sum) FILTER (NOT isnan(amt_credit_sum)) AS bureau_credit_sum_mean,
       avg(amt_credit_sum_debt) FILTER (NOT isnan(amt_credit_sum_debt)) AS bureau_credit_sum_debt_mean,
       max(credit_day_overdue) FILTER (NOT isnan(credit_day_overdue)) AS bureau_credit_day_overdue_max,
       avg(amt_credit_sum_overdue) FILTER (NOT isnan(amt_credit_sum_overdue)) AS bureau_credit_sum_overdue_mean,
       avg(bureau_balance_dpd_rate) AS bureau_balance_dpd_rate_mean
FROM bureau LEFT JOIN credit_delinquency_rate USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
