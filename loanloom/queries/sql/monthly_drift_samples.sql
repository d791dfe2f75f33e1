-- uses: filled_numbers, logged_fields
WITH logged AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(logged_at)))::DATE AS log_month, name, number
    FROM logged_fields
    WHERE is_numeric
    QUALIFY count(*) OVER (PARTITION BY log_month, name) >= 30
)
SELECT {'log_month': log_month, 'feature': name} AS segment, number AS value, 1 AS target FROM logged
UNION ALL
SELECT {'log_month': log_month, 'feature': name}, value, 0
FROM filled_numbers, (SELECT DISTINCT log_month FROM logged)
