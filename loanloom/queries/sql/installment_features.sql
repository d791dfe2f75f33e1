-- uses: payment_behaviour
SELECT sk_id_curr,
       count(sk_id_prev) AS installments_count,
       avg(is_late) AS installments_late_rate,
       avg(payment_diff) AS installments_payment_diff_mean
FROM payment_behaviour
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
