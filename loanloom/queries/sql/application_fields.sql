-- One row per applicant and field. The target is null for unlabelled applicants.
WITH applications AS (FROM application_train UNION ALL BY NAME FROM application_test)
SELECT sk_id_curr AS id, target, upper(name) AS name, if(isnan(cell), NULL, cell) AS number, NULL AS text
FROM applications UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^(amt|days|cnt|ext)_')))
UNION ALL
SELECT sk_id_curr, target, upper(name), NULL,
       CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
                              '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
            THEN cell ELSE 'Unknown' END
FROM applications
UNPIVOT INCLUDE NULLS (cell FOR name IN (code_gender, flag_own_car, flag_own_realty, name_education_type))
