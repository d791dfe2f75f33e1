-- The deployed model's input for a table fields (id, name, number, text), for both ways to fill gaps.
-- uses: model_features
WITH entries AS (
    SELECT id, fill, position, saved_median,
           CASE WHEN level IS NOT NULL THEN (coalesce(text, 'Unknown') = level)::DOUBLE
                WHEN feature = 'DAYS_EMPLOYED_ANOM' THEN ((number = 365243) IS TRUE)::DOUBLE
                WHEN feature = 'DAYS_EMPLOYED' THEN nullif(number, 365243)
                ELSE number END AS value
    FROM fields JOIN model_features USING (name), (VALUES ('zero'), ('median')) AS fills(fill)
)
SELECT id, fill,
       (count(*) - count(value))::INT AS n_filled,
       list(coalesce(value, CASE fill WHEN 'median' THEN saved_median ELSE 0 END) ORDER BY position) AS x
FROM entries
GROUP BY id, fill
