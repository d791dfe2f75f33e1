-- One row per log row and field.
-- uses: field_names
WITH cells AS (
    SELECT log_id AS id, logged_at, name, is_numeric,
           CASE WHEN json_valid(features_json) THEN json_extract(features_json, '$.' || name) END AS cell
    FROM prediction_log, field_names
)
SELECT id, logged_at, name, is_numeric,
       CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN if(isnan(cell::DOUBLE), NULL, cell::DOUBLE) END AS number,
       CASE WHEN json_type(cell) = 'VARCHAR' THEN json_extract_string(cell, '$') END AS text
FROM cells
