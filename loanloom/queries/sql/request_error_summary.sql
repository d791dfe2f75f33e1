-- uses: request_validation
WITH dated AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS request_date, bad_fields,
           count(*) OVER (PARTITION BY request_date) AS n_requests
    FROM scoring_requests JOIN request_validation USING (request_id)
)
SELECT request_date, bad_field, count(*) AS n_failed, n_requests, count(*) / n_requests AS failed_share
FROM (SELECT request_date, n_requests, unnest(bad_fields) AS bad_field FROM dated)
GROUP BY request_date, bad_field, n_requests
