-- uses: labelled_scores
WITH costs AS (
    SELECT step::INT AS threshold_percent,
           count(*) FILTER (p < step / 100) AS n_approved,
           count(*) FILTER (p < step / 100 AND target = 1) AS n_bad_approved,
           count(*) FILTER (p >= step / 100 AND target = 0) AS n_good_refused,
           10 * n_bad_approved + n_good_refused AS total_cost
    FROM range(1, 100) AS steps(step) LEFT JOIN labelled_scores ON true
    GROUP BY step
)
SELECT *, row_number() OVER (ORDER BY total_cost, threshold_percent) = 1 AS is_best FROM costs
