-- uses: observed_numbers
SELECT segment AS feature,
       count(value) AS n_values,
       count(*) - count(value) AS n_missing,
       median(value) AS median_value
FROM observed_numbers
GROUP BY segment
