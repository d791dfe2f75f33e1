-- One row per request and field, with its value and whether it keeps its rule.
-- uses: field_names
WITH documents AS (
    SELECT request_id AS id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM scoring_requests
),
typed AS (
    SELECT id, name, place, document IS NOT NULL AS is_readable,
           json_type(document, '$.' || name) AS kind,
           json_extract_string(document, '$.' || name) AS raw,
           CASE WHEN kind = 'BOOLEAN' THEN (raw = 'true')::DOUBLE
                WHEN regexp_full_match(raw, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN raw::DOUBLE
           END AS number,
           CASE WHEN kind = 'VARCHAR' THEN raw END AS text
    FROM documents, field_names
)
SELECT id, name, place, is_readable, number, text,
       (CASE WHEN name LIKE 'AMT%' THEN number > 0
             WHEN name = 'DAYS_BIRTH' THEN number = trunc(number) AND number < 0
             WHEN name LIKE 'DAYS%' THEN number = trunc(number)
             WHEN name = 'CNT_CHILDREN' THEN number = trunc(number) AND number >= 0
             WHEN name LIKE 'EXT%' THEN number BETWEEN 0 AND 1
             WHEN name = 'CODE_GENDER' THEN text IN ('M', 'F', 'Unknown')
             WHEN name LIKE 'FLAG%' THEN text IN ('Y', 'N')
             ELSE text IS NOT NULL END) IS TRUE AS keeps_rule
FROM typed
