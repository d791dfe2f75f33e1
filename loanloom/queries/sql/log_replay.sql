-- uses: logged_fields as fields, scores, logged_decisions
SELECT logged.decision AS logged_decision, scores.decision AS new_decision,
       count(*) AS n_requests,
       avg(probability_of_default) AS mean_logged_probability,
       avg(p) AS mean_new_probability
FROM logged_decisions logged JOIN scores ON id = log_id
WHERE fill = 'zero'
GROUP BY 1, 2
