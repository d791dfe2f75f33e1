-- Each logged request by month, with its probability if its outcome is known.
SELECT date_trunc('month', make_timestamp(epoch_us(logged_at)))::DATE AS segment,
       CASE WHEN target IS NOT NULL THEN probability_of_default END AS value,
       target
FROM prediction_log
LEFT JOIN (SELECT log_id, max(target) AS target FROM log_outcomes WHERE target IN (0, 1) GROUP BY log_id) USING (log_id)
