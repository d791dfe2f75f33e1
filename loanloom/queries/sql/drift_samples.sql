-- Cleaned training values (target 0) against logged ones (target 1).
-- uses: filled_numbers, logged_fields
SELECT name AS segment, value, 0 AS target FROM filled_numbers
UNION ALL
SELECT name, number, 1 FROM logged_fields WHERE is_numeric
