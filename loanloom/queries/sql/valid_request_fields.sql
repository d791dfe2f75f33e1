-- uses: request_fields
SELECT * FROM request_fields QUALIFY bool_and(keeps_rule) OVER (PARTITION BY id)
