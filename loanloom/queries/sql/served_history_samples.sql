-- The history of the training applicants (target 0) against that of the valid requests (target 1).
-- uses: history_enrichment, request_history_lookup
SELECT upper(name) AS segment, round(value, 6) AS value, target
FROM (
    SELECT 0 AS target, COLUMNS('^(bureau|prev_app|installments|cc)_')::DOUBLE FROM history_enrichment
    UNION ALL BY NAME
    SELECT 1 AS target, COLUMNS('^(bureau|prev_app|installments|cc)_')::DOUBLE FROM request_history_lookup
)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (target))))
