-- AUC and KS for each segment of a table samples (segment, value, target). Null values are left out.
WITH ranked AS (
    SELECT segment, target,
           rank() OVER up_to + (count(*) OVER (PARTITION BY segment, value) - 1) / 2 AS mid_rank,
           sum(target) OVER up_to / nullif(sum(target) OVER whole, 0)
               - sum(1 - target) OVER up_to / nullif(sum(1 - target) OVER whole, 0) AS gap
    FROM samples
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY segment), up_to AS (PARTITION BY segment ORDER BY value)
)
SELECT segment,
       count(target) AS n_values,
       count(*) FILTER (target = 1) AS n_defaults,
       (sum(mid_rank * target) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * (n_values - n_defaults), 0) AS auc,
       max(abs(gap)) AS ks_statistic
FROM (SELECT DISTINCT segment FROM samples) LEFT JOIN ranked USING (segment)
GROUP BY segment
