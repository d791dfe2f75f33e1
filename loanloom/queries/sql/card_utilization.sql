SELECT sk_id_curr, sk_id_prev, if(isnan(used), NULL, used) AS utilization
FROM (SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS used FROM credit_card_balance)
