-- uses: bureau_features, previous_application_features, pos_cash_features
-- uses: installment_features, credit_card_features
SELECT *,
       (bureau_count IS NOT NULL)::INT AS has_bureau_history,
       (prev_app_count IS NOT NULL)::INT AS has_previous_application
FROM bureau_features
FULL JOIN previous_application_features USING (sk_id_curr)
FULL JOIN pos_cash_features USING (sk_id_curr)
FULL JOIN installment_features USING (sk_id_curr)
FULL JOIN credit_card_features USING (sk_id_curr)
