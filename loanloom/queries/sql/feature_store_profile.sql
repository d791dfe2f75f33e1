-- uses: feature_store
SELECT upper(name) AS feature,
       count(value) AS n_values,
       count(*) - count(value) AS n_missing,
       min(value) AS min_value,
       median(value) AS median_value,
       avg(value) AS mean_value,
       max(value) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM feature_store)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
GROUP BY name
