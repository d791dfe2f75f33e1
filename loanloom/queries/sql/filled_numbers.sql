-- uses: observed_numbers
SELECT id, segment AS name, coalesce(value, median(value) OVER (PARTITION BY segment)) AS value
FROM observed_numbers
