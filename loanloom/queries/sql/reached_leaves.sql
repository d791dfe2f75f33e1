-- uses: vectors, leaves
SELECT id, fill, n_filled, tree_number, leaf_value
FROM vectors, leaves
WHERE x[a.position] >= a.low AND x[a.position] < a.high
  AND x[b.position] >= b.low AND x[b.position] < b.high
  AND x[c.position] >= c.low AND x[c.position] < c.high
  AND x[d.position] >= d.low AND x[d.position] < d.high
