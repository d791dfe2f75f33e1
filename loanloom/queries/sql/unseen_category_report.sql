-- uses: logged_fields, model_features
SELECT name AS category, level AS category_value,
       count(*) AS n_requests,
       count(*) / (SELECT count(*) FROM prediction_log) AS request_share,
       make_timestamp(epoch_us(min(logged_at))) AS first_seen,
       make_timestamp(epoch_us(max(logged_at))) AS last_seen
FROM (SELECT name, coalesce(text, 'Unknown') AS level, logged_at FROM logged_fields WHERE NOT is_numeric)
ANTI JOIN model_features USING (name, level)
GROUP BY name, level
