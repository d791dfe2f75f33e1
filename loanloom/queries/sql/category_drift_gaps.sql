-- The drift report on categories without its p-values.
-- uses: training_table, log_expand
WITH samples AS (
    FROM (
        SELECT false AS is_live, code_gender, flag_own_car, flag_own_realty, name_education_type FROM training_table
        UNION ALL
        SELECT true, code_gender, flag_own_car, flag_own_realty, name_education_type FROM log_expand
    )
    UNPIVOT (level FOR name IN (COLUMNS(* EXCLUDE (is_live))))
),
levels AS (
    SELECT name, count(*) FILTER (NOT is_live) AS train, count(*) FILTER (is_live) AS live
    FROM samples
    GROUP BY name, level
),
totals AS (SELECT name, sum(train)::BIGINT AS n_train, sum(live)::BIGINT AS n_live FROM levels GROUP BY name),
cells AS (SELECT *, (train + live) / (n_train + n_live) AS share FROM levels JOIN totals USING (name))
SELECT upper(name) AS category, n_train, n_live,
       count(*) AS n_levels,
       sum(abs(train / n_train - live / n_live)) / 2 AS share_shift,
       sum((train - share * n_train) ** 2 / (share * n_train) + (live - share * n_live) ** 2 / (share * n_live))
           AS chi_square
FROM cells
WHERE least(n_train, n_live) > 0 AND (SELECT count(*) FROM prediction_log) >= 30
GROUP BY ALL
