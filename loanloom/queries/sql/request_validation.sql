-- uses: request_fields
SELECT id AS request_id,
       bool_and(keeps_rule) AS is_valid,
       CASE WHEN bool_and(is_readable) THEN coalesce(list(name ORDER BY place) FILTER (NOT keeps_rule), [])
            ELSE ['body'] END AS bad_fields
FROM request_fields
GROUP BY id
