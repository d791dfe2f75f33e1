-- Each leaf as four conditions a to d, one per feature on its path: low <= x[position] < high, which a
-- share of the training weight meets. Paths with fewer features are padded with conditions that always hold.
-- uses: model_features
WITH RECURSIVE walk AS (
    SELECT tree_id, nodes, 0 AS place, []::STRUCT(feature VARCHAR, low DOUBLE, high DOUBLE, share DOUBLE)[] AS path
    FROM model_trees
    UNION ALL
    SELECT tree_id, nodes, child,
           list_append(path, {
               'feature': node.feature,
               'low': CASE WHEN child = node.left_child THEN '-inf'::DOUBLE ELSE node.threshold END,
               'high': CASE WHEN child = node.left_child THEN node.threshold ELSE 'inf'::DOUBLE END,
               'share': nodes[child + 1].cover / node.cover})
    FROM (SELECT *, unnest([node.left_child, node.right_child]) AS child
          FROM (SELECT *, nodes[place + 1] AS node FROM walk))
    WHERE child IS NOT NULL
),
ends AS (SELECT tree_id, place, path, nodes[place + 1].leaf_value AS leaf_value FROM walk WHERE leaf_value NOTNULL),
conditions AS (
    SELECT tree_id, place, {'position': position, 'low': max(low), 'high': min(high), 'share': product(share)} AS met
    FROM (SELECT tree_id, place, unnest(path, recursive := true) FROM ends) JOIN model_features USING (feature)
    GROUP BY tree_id, place, position
),
padded AS (
    SELECT tree_id, leaf_value,
           list_resize(coalesce(list(met) FILTER (met NOTNULL), []), 4,
                       {'position': 1, 'low': '-inf'::DOUBLE, 'high': 'inf'::DOUBLE, 'share': 1::DOUBLE}) AS four
    FROM ends LEFT JOIN conditions USING (tree_id, place)
    GROUP BY tree_id, place, leaf_value
)
SELECT dense_rank() OVER (ORDER BY tree_id) AS tree_number, leaf_value,
       four[1] AS a, four[2] AS b, four[3] AS c, four[4] AS d
FROM padded
