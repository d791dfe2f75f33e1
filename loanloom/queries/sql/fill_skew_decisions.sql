-- uses: unlabelled_fields as fields, scores
SELECT zeros.decision AS zero_decision, medians.decision AS median_decision,
       count(*) AS n_applicants,
       count(*) FILTER (zeros.n_filled > 0) AS n_with_gaps,
       avg(zeros.p) AS mean_zero_probability,
       avg(medians.p) AS mean_median_probability
FROM scores zeros JOIN scores medians USING (id)
WHERE zeros.fill = 'zero' AND medians.fill = 'median'
GROUP BY 1, 2
