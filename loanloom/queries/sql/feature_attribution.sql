-- uses: valid_request_fields as fields, impacts, leaves
SELECT id AS request_id, feature, feature_value, impact,
       (SELECT sum(leaf_value * a.share * b.share * c.share * d.share) FROM leaves) AS base_value
FROM impacts
