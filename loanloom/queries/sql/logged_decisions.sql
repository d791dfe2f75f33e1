SELECT log_id, probability_of_default,
       floor(300 + (1 - probability_of_default) * 550)::INT AS risk_score,
       CASE WHEN probability_of_default < 0.10 THEN 'APPROVE'
            WHEN probability_of_default < 0.25 THEN 'REVIEW' ELSE 'REJECT' END AS decision
FROM prediction_log
