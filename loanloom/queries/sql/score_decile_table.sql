-- uses: labelled_scores
WITH dealt AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY p DESC, id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM labelled_scores
)
SELECT decile,
       count(*) AS n_applicants,
       sum(target)::BIGINT AS n_defaults,
       avg(target) AS default_rate,
       min(p) AS min_probability,
       avg(p) AS mean_probability,
       max(p) AS max_probability,
       sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
FROM dealt
GROUP BY decile
