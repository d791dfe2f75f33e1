-- uses: filled_numbers, labelled_fields, field_names, category_vocabulary
WITH entries AS (
    SELECT id, place - 1 AS position, value FROM filled_numbers JOIN field_names USING (name)
    UNION ALL
    SELECT sk_id_curr, 11, CASE WHEN days_employed = 365243 THEN 1 ELSE 0 END FROM application_train
    UNION ALL
    SELECT id, feature_position, (text = category_level)::DOUBLE
    FROM labelled_fields JOIN category_vocabulary ON name = category
)
SELECT sk_id_curr, target, list(value ORDER BY position) AS features
FROM application_train JOIN entries ON id = sk_id_curr
GROUP BY sk_id_curr, target
