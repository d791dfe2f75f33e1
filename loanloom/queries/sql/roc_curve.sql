-- uses: labelled_scores
SELECT risk_score,
       count(*) AS n_applicants,
       sum(target)::BIGINT AS n_defaults,
       sum(sum(target)) OVER up_to / nullif(sum(sum(target)) OVER (), 0) AS true_positive_rate,
       sum(sum(1 - target)) OVER up_to / nullif(sum(sum(1 - target)) OVER (), 0) AS false_positive_rate
FROM labelled_scores
GROUP BY risk_score
WINDOW up_to AS (ORDER BY risk_score)
