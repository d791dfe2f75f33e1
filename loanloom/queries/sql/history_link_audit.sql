WITH applicants AS (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test),
by_applicant AS (
    SELECT 'bureau' AS source_table, sk_id_curr, t::VARCHAR AS content FROM bureau t
    UNION ALL SELECT 'previous_application', sk_id_curr, t::VARCHAR FROM previous_application t
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, t::VARCHAR FROM pos_cash_balance t
    UNION ALL SELECT 'installments_payments', sk_id_curr, t::VARCHAR FROM installments_payments t
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, t::VARCHAR FROM credit_card_balance t
),
linked AS (
    SELECT source_table, sk_id_curr AS link, content, sk_id_curr IN (FROM applicants) AS is_found
    FROM by_applicant
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, t::VARCHAR, sk_id_bureau IN (SELECT sk_id_bureau FROM bureau)
    FROM bureau_balance t
)
SELECT source_table,
       count(*) AS n_rows,
       count(*) - count(link) AS n_null_link,
       count(link) FILTER (is_found IS NOT TRUE) AS n_unmatched,
       count(*) - count(DISTINCT content) AS n_repeats
FROM linked
GROUP BY source_table
