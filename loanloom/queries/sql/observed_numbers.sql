-- The labelled applicants' numerics, with null for the not-employed code.
-- uses: labelled_fields
SELECT id, target, name AS segment,
       CASE WHEN name = 'DAYS_EMPLOYED' THEN nullif(number, 365243) ELSE number END AS value
FROM labelled_fields
WHERE text IS NULL
