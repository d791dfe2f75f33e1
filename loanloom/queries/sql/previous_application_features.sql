SELECT sk_id_curr,
       count(sk_id_prev) AS prev_app_count,
       count(*) FILTER (name_contract_status = 'Approved') / count(*) AS prev_app_approved_rate,
       count(*) FILTER (name_contract_status = 'Refused') / count(*) AS prev_app_refused_rate,
       avg(amt_credit) FILTER (NOT isnan(amt_credit)) AS prev_app_amt_credit_mean,
       avg(amt_annuity) FILTER (NOT isnan(amt_annuity)) AS prev_app_amt_annuity_mean,
       avg(days_decision) FILTER (NOT isnan(days_decision)) AS prev_app_days_decision_mean
FROM previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
