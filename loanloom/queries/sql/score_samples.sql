-- uses: labelled_scores
SELECT 'all' AS segment, p AS value, target FROM labelled_scores
