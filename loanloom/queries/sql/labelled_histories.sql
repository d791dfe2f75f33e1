-- Every labelled applicant with all store features.
-- uses: feature_store
SELECT applicant.sk_id_curr, target,
       store.* EXCLUDE (sk_id_curr, has_bureau_history, has_previous_application),
       coalesce(has_bureau_history, 0) AS has_bureau_history,
       coalesce(has_previous_application, 0) AS has_previous_application,
       store.sk_id_curr IS NOT NULL AS used_credit_history
FROM application_train applicant LEFT JOIN feature_store store ON applicant.sk_id_curr = store.sk_id_curr
