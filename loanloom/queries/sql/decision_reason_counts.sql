-- uses: request_answers
WITH listed AS (
    SELECT decision, n_requests, top_reasons[1].feature AS first_feature, unnest(top_reasons, recursive := true)
    FROM (SELECT *, count(*) OVER (PARTITION BY decision) AS n_requests FROM request_answers)
)
SELECT decision, feature,
       count(*) AS n_listed,
       count(*) FILTER (feature = first_feature) AS n_first,
       count(*) FILTER (impact > 0) AS n_adverse,
       count(*) / n_requests AS listed_share
FROM listed
GROUP BY decision, feature, n_requests
