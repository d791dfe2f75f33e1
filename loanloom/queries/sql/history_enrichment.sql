-- uses: labelled_histories
SELECT sk_id_curr, target,
       bureau_count, bureau_active_count, bureau_credit_sum_debt_mean, bureau_credit_day_overdue_max,
       prev_app_count, prev_app_approved_rate, prev_app_refused_rate,
       installments_late_rate, cc_utilization_mean, cc_dpd_mean,
       has_bureau_history, has_previous_application, used_credit_history
FROM labelled_histories
