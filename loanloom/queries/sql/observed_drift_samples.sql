-- uses: observed_numbers, logged_fields
SELECT segment, value, 0 AS target FROM observed_numbers
UNION ALL
SELECT name, CASE WHEN name = 'DAYS_EMPLOYED' THEN nullif(number, 365243) ELSE number END, 1
FROM logged_fields
WHERE is_numeric
