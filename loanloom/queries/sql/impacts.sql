-- Shapley values from their definition: each condition of a leaf, over all subsets of its other three.
-- uses: vectors, leaves, model_features
WITH turns AS (
    SELECT leaf_value, a, b, c, d FROM leaves
    UNION ALL SELECT leaf_value, b, c, d, a FROM leaves
    UNION ALL SELECT leaf_value, c, d, a, b FROM leaves
    UNION ALL SELECT leaf_value, d, a, b, c FROM leaves
),
terms AS (
    SELECT id, a.position, leaf_value, a.share AS za, b.share AS zb, c.share AS zc, d.share AS zd,
           (x[a.position] >= a.low AND x[a.position] < a.high)::DOUBLE AS oa,
           (x[b.position] >= b.low AND x[b.position] < b.high)::DOUBLE AS ob,
           (x[c.position] >= c.low AND x[c.position] < c.high)::DOUBLE AS oc,
           (x[d.position] >= d.low AND x[d.position] < d.high)::DOUBLE AS od
    FROM vectors, turns
    WHERE fill = 'zero'
),
summed AS (
    SELECT id, position,
           sum(leaf_value * (oa - za) * (
               (zb * zc * zd + ob * oc * od) / 4
               + (ob * zc * zd + zb * oc * zd + zb * zc * od + ob * oc * zd + ob * zc * od + zb * oc * od) / 12
           )) AS total
    FROM terms
    GROUP BY id, position
)
SELECT id, position, feature, x[position] AS feature_value, coalesce(total, 0) AS impact,
       (row_number() OVER (PARTITION BY id ORDER BY abs(impact) DESC, position))::INT AS reason_rank
FROM (FROM vectors, model_features WHERE fill = 'zero') LEFT JOIN summed USING (id, position)
