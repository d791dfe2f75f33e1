-- The labelled applicants' log-odds after every 25 trees and after the last.
-- uses: labelled_fields as fields, reached_leaves
SELECT tree_number::INT AS segment, sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_number) AS value, target
FROM reached_leaves JOIN application_train ON id = sk_id_curr
WHERE fill = 'zero'
QUALIFY tree_number % 25 = 0 OR tree_number = (SELECT count(*) FROM model_trees)
