SELECT sk_id_curr, sk_id_prev,
       CASE WHEN NOT isnan(delay) AND delay > 0 THEN 1 ELSE 0 END AS is_late,
       if(isnan(surplus), NULL, surplus) AS payment_diff
FROM (SELECT *, days_entry_payment - days_instalment AS delay, amt_payment - amt_instalment AS surplus
      FROM installments_payments)
