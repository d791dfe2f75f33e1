-- uses: request_validation, feature_store
WITH sourced AS (
    SELECT request_id,
           CASE WHEN is_valid THEN json_extract(body, '$.credit_history') END AS stated,
           CASE WHEN json_type(stated) = 'OBJECT' THEN 'request'
                WHEN store.sk_id_curr IS NOT NULL THEN 'store' ELSE 'none' END AS history_source,
           to_json(store) AS stored
    FROM scoring_requests request
    JOIN request_validation USING (request_id)
    LEFT JOIN feature_store store ON request.sk_id_curr = store.sk_id_curr
    WHERE is_valid
),
cells AS (
    SELECT request_id, history_source, place,
           CASE history_source WHEN 'request' THEN json_extract(stated, '$.' || upper(name))
                ELSE json_extract(stored, '$.' || name) END AS cell
    FROM sourced, unnest([
        'bureau_count', 'bureau_active_count', 'bureau_credit_sum_debt_mean', 'bureau_credit_day_overdue_max',
        'prev_app_count', 'prev_app_approved_rate', 'prev_app_refused_rate',
        'installments_late_rate', 'cc_utilization_mean', 'cc_dpd_mean'
    ]) WITH ORDINALITY AS features(name, place)
),
histories AS (
    SELECT request_id, history_source,
           list(CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell::DOUBLE END ORDER BY place) AS h
    FROM cells
    GROUP BY request_id, history_source
)
SELECT request_id, history_source, history_source <> 'none' AS used_credit_history,
       h[1] AS bureau_count, h[2] AS bureau_active_count, h[3] AS bureau_credit_sum_debt_mean,
       h[4] AS bureau_credit_day_overdue_max, h[5] AS prev_app_count, h[6] AS prev_app_approved_rate,
       h[7] AS prev_app_refused_rate, h[8] AS installments_late_rate, h[9] AS cc_utilization_mean,
       h[10] AS cc_dpd_mean,
       (h[1] IS NOT NULL)::INT AS has_bureau_history, (h[5] IS NOT NULL)::INT AS has_previous_application
FROM histories
