-- The exact numbers that approx_history_coverage estimates.
WITH named AS (
    SELECT 'bureau' AS source, sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
)
SELECT coalesce(source, 'all') AS source_table, count(*) AS n_rows, count(DISTINCT sk_id_curr) AS n_applicants
FROM named
GROUP BY ROLLUP (source)
