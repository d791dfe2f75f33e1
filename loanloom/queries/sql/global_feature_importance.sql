-- uses: labelled_fields as fields, impacts
SELECT feature,
       avg(abs(impact)) AS mean_abs_impact,
       avg(impact) AS mean_impact,
       (row_number() OVER (ORDER BY mean_abs_impact DESC, position))::INT AS importance_rank
FROM impacts
GROUP BY feature, position
