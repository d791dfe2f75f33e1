-- uses: labelled_histories
SELECT has_bureau_history, has_previous_application, used_credit_history,
       count(*) AS n_applicants,
       sum(target)::BIGINT AS n_defaults,
       avg(target) AS default_rate,
       count(*) / (SELECT count(*) FROM application_train) AS applicant_share
FROM labelled_histories
GROUP BY 1, 2, 3
