WITH totals AS (
    SELECT count(*) AS n, sum(target)::BIGINT AS bad, (n + 4) // 5 AS held_out,
           (2 * held_out * bad + n - 1) // (2 * n) AS bad_held_out
    FROM application_train
),
classes AS (
    SELECT target,
           CASE target WHEN 1 THEN bad_held_out ELSE held_out - bad_held_out END AS n_val,
           count(*) - n_val AS n_train
    FROM application_train, totals
    GROUP BY target, held_out, bad_held_out
)
SELECT target, n_train, n_val,
       CASE target WHEN 0 THEN 1
            ELSE (SELECT nullif(n_train, 0) FROM classes WHERE target = 0) / nullif(n_train, 0) END AS row_weight
FROM classes
