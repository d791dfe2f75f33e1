-- uses: labelled_scores
SELECT decision,
       count(*) AS n_applicants,
       sum(target)::BIGINT AS n_defaults,
       count(*) / (SELECT count(*) FROM application_train) AS applicant_share,
       avg(target) AS default_rate,
       avg(p) AS mean_probability,
       coalesce(sum(if(isnan(amt_credit), NULL, amt_credit)), 0) AS credit_sum,
       coalesce(sum(if(isnan(amt_credit), NULL, amt_credit)) FILTER (target = 1), 0) AS defaulted_credit_sum
FROM labelled_scores
GROUP BY decision
