-- uses: feature_store
SELECT count(*) AS training_rows,
       avg(target) AS default_rate,
       (SELECT count(*) FROM feature_store) AS store_applicants,
       26 AS store_features
FROM application_train
