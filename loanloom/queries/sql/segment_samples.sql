-- uses: labelled_scores, labelled_fields
SELECT [name, text] AS segment, p AS value, labelled_scores.target
FROM labelled_scores JOIN labelled_fields USING (id)
WHERE text IS NOT NULL
