-- Each month's logged probabilities (target 1) against those of the month before (target 0).
WITH logged AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(logged_at)))::DATE AS log_month, probability_of_default
    FROM prediction_log
)
SELECT log_month AS segment, probability_of_default AS value, 1 AS target FROM logged
UNION ALL
SELECT (log_month + INTERVAL 1 MONTH)::DATE, probability_of_default, 0 FROM logged
